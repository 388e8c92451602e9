"""Personal data against plain Python patterns; every address, number and account here is made up."""

from __future__ import annotations

import random
import re

from gridpress.llm.personal_data import KINDS, find_personal_data, running_sums
from pyspark.sql import functions as F

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def confirmed(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_spans_match_plain_patterns(spark):
    draw = random.Random(5)
    bits = ["a@b.c", "x.y%@mail-1.example.com", "@", ".", "-", " ", "1", "255", "256", "10.0.0.1", "4111 1111-1111 1111",
            "+1 (017) 555-7713", "+49", "(", "_d@e.f", "é", "🙂", "\n", "00", "é@a.b", "%"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(1, 14))) for _ in range(3000)]
    texts += [None, "", "1" * 50_000, "a" * 50_000 + "@", "1.2.3.4," * 3000, "+1" + " " * 50_000, "a.b@c.d " * 2500]
    frame = spark.createDataFrame(list(enumerate(texts)), "personal long, text string")
    rows = find_personal_data(frame, kinds=KINDS[:4]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = [
            (kind, m.start(), m.end())
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, r["text"] or "")
            if confirmed(kind, m[0])
        ]
        assert [(s["kind"], s["start"], s["end"]) for s in r["personal_"]] == expected


def test_context_and_checksums_decide_on_unclear_kinds(spark):
    cases = {
        "Please transfer to IBAN GB82 WEST 1234 5698 7654 32 PLEASE": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "DE89370400440532013000 it is": [("iban", "DE89370400440532013000")],
        "DE88370400440532013000 has a wrong checksum": [],
        "her SSN is 078-05-1120.": [("national_id", "078-05-1120")],
        "row 078-05-1120 of the list": [],
        "call 555-123-4567 now": [("local_phone", "555-123-4567")],
        "order no 555-123-4567, call it": [],
        "555-123-4567": [],
    }
    rows = find_personal_data(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert {r["text"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["personal"]] for r in rows} == cases
    assert all(0 <= s["score"] <= 100 for r in rows for s in r["personal"])
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_running_sums_of_any_length(spark):
    values = [list(range(n)) for n in (0, 1, 999, 1000, 1001, 5003)]
    frame = spark.createDataFrame([(v,) for v in values], "v array<int>")
    for r in frame.select("v", running_sums(F.col("v")).alias("s")).collect():
        assert r["s"] == [sum(r["v"][: i + 1]) for i in range(len(r["v"]))]
