"""The filter audit against applying every order of filters to every document."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from corpus import SCHEMA, documents, words

from gridpress.llm.filter_audit import FILTERS, audit_filters, document_failures

NUMBERS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(rows):
    """(source, failing filters, doc_id) per row, in order of doc_id, null last."""
    seen = set()
    for doc_id, text, source in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text, w = text or "", words(text)
        fails = {
            "A": len(w) < 50,
            "B": 100 * len(set(w)) < 65 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": text in seen,
        }
        seen.add(text)
        yield source or "", {f for f, x in fails.items() if x}, doc_id


def every_order(rows, good, toxic):
    parts, out = defaultdict(list), {}
    for part, fails, doc_id in failures(rows):
        parts[part].append((fails, doc_id in good, doc_id in toxic))
    for part, docs in parts.items():
        shapley = defaultdict(int)
        for order in permutations(FILTERS):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                redundant = sum(f in d[0] for d in docs) - len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)
                ]
        for (p, order, step), numbers in out.items():
            if p == part:
                numbers.append(shapley[order[step - 1]])
    return out


def test_audit_matches_every_order(spark):
    texts = [t for _, t, *_ in documents()]
    texts += ["AB cd " * 40, "AB cd " * 40, "# " + texts[0], "ONE #", "ONE #", None, ""]
    rows = [(i if i % 11 else None, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(texts)]
    flags = [(i, i % 2, i % 3 % 2) for i in range(0, 30, 2)] + [(4, 1, 1), (4, 1, 1), (6, None, None), (None, 1, 1)]
    good, toxic = ({r[0] for r in flags if r[k] == 1 and r[0] is not None} for k in (1, 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    labels = spark.createDataFrame(flags, "doc_id long, quality int, toxic int")
    found = audit_filters(document_failures(docs, labels)).collect()
    expected = every_order(rows, good, toxic)
    assert len(found) == len(expected)
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in NUMBERS] for r in found} == expected


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(document_failures(spark.createDataFrame([], SCHEMA), labels)).count() == 0
