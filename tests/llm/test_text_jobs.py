"""Token files, token counts, languages and licences."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import SCHEMA, documents

from gridpress.llm.encoding import Encoder, tokenizer_path
from gridpress.llm.languages import fit_languages, predict_languages
from gridpress.llm.licence_texts import LICENCE_TEXTS, published_texts
from gridpress.llm.licences import scan_licences
from gridpress.llm.token_counts import context_limits, length_histogram
from gridpress.llm.token_files import read_token_files, write_token_files

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of vocabularies")


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_path())


@needs_vocabulary
def test_pieces_give_the_ids_of_whole_texts(encoder):
    draw = random.Random(3)
    bits = [" ", "  ", "\n", "\t", "a", "B", "é", "'s", "'", ".", "!!", "12", " ", "　", "«", "日本", "🙂"]
    bits += ["<|endoftext|>", "\x1f", "\x85", "it's", "word", "\r\n", "\x00"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(25))) for _ in range(4000)] + [None, ""]
    found = [ids[a:b].tolist() for ids, cuts in encoder.encode(pa.array(texts)) for a, b in zip(cuts, cuts[1:])]
    assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@needs_vocabulary
def test_token_files_read_back_in_order(docs, spark, encoder, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, tokenizer_path())
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in documents()), key=lambda i: (i is not None, i))
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(found, found[1:]))
    text = {i: t for i, t, *_ in documents()}
    for r in found:
        if r["doc_id"] is not None:
            ids = [*encoder.tokenizer.encode(text[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


@needs_vocabulary
def test_limits_match_counts_of_every_document(docs, encoder):
    lengths = np.array([len(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t, *_ in documents()])
    rows = context_limits(length_histogram(docs, tokenizer_path())).collect()
    assert {r["n_tokens"] for r in rows} == set(lengths.tolist())
    for r in rows:
        limit = r["n_tokens"]
        assert r["docs"] == (lengths == limit).sum() and r["docs_longer"] == (lengths > limit).sum()
        assert r["tokens_truncated"] == np.minimum(lengths, limit).sum() and r["total_tokens"] == lengths.sum()
        assert r["quantile"] == (lengths <= limit).mean()


# invented words from two sets of syllables stand for two languages
SYLLABLES = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["stru", "gherk", "plim", "vost"]}


def invented_text(lang, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 5))) for _ in range(25))


def test_languages_of_held_out_texts(spark):
    rows = [(i, invented_text(lang, i * 2 + k), lang) for i in range(60) for k, lang in enumerate(SYLLABLES)]
    train = spark.createDataFrame([*rows[:80], (None, None, "aa"), (5, "ka", None)], "doc_id long, text string, lang string")
    model = fit_languages(train)
    odd = [(900, None), (901, ""), (902, "12 -- 34"), (None, "ka lo")]
    test = spark.createDataFrame([(1000 + i, t) for i, (_, t, _) in enumerate(rows[80:])] + odd, "doc_id long, text string")
    found = predict_languages(test, model).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in found}
    assert all(got[1000 + i] == lang for i, (*_, lang) in enumerate(rows[80:]))
    assert [got[i] for i in (900, 901, 902, None)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = fit_languages(train.where("lang is null"))
    assert {r["lang_pred"] for r in predict_languages(test, nothing).collect()} == {"und"}


def test_languages_with_little_text_do_not_win_the_others(spark):
    texts = [(invented_text(lang, i * 2 + k), lang) for i in range(60) for k, lang in enumerate(SYLLABLES)]
    # one short text, texts without letters, and one text copied many times
    few = [("wuzu fyxu", "a0"), ("12 -- 34", "zxx"), *[("quidd oquoa quidd", "cc")] * 3000]
    model = fit_languages(spark.createDataFrame([*texts[:80], *few], "text string, lang string"))
    asked = [*texts[80:], ("wuzu fyxu wuzu", "a0"), ("oquoa quidd", "cc")]
    found = predict_languages(spark.createDataFrame(asked, "text string, lang string").select("lang", "text"), model)
    assert all(r["lang_pred"] == r["lang"] for r in found.collect())


def test_copies_do_not_thin_out_the_sample(spark):
    texts = [(f"{invented_text('aa', i)} rare", "aa") for i in range(20)]
    model = fit_languages(spark.createDataFrame(texts * 100, "text string, lang string"), sample_docs=20)
    assert "rare" in model.words


def test_licences_in_any_layout(spark):
    mit = next(t for name, t in LICENCE_TEXTS if name == "MIT" and len(t) > 100)
    rows = [
        (1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("\n", "\r\n * ")),
        (2, "Some text.\nreleased under the  MIT Licence\nMore.\nAll rights reserved.\nAll Rights Reserved"),
        (3, "Released under the MIT License. And more on the same line."),
        (4, None),
        (5, ""),
        (None, "Licensed under CC BY-NC 4.0."),
    ]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {
        (1, "document", "MIT", 1),
        (2, "line", "MIT", 1),
        (2, "line", "proprietary", 2),
        (None, "document", "CC-BY-NC-4.0", 1),
        (None, "line", "CC-BY-NC-4.0", 1),
    }
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_licence_files_are_found(spark):
    short = {name: t for name, t in LICENCE_TEXTS if name in ("MIT", "ISC") and len(t) > 100}
    whole = dict(reversed(published_texts()))
    # made-up owners
    owner = "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n"
    isc = short["ISC"].replace("provided that the above copyright notice", "provided that the above\ncopyright notice")
    files = {
        "MIT": f"The MIT License (MIT)\n\n{owner}{short['MIT']}",
        "ISC": f"ISC License\n\n{owner}{isc}",
        "BSD-3-Clause": f"BSD 3-Clause License\n\n{owner}" + whole["BSD-3-Clause"].split("reserved.")[1].replace("University", "Somebody"),
        "Apache-2.0": whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Somebody"),
        **{name: whole[name].replace("\n", "\r\n") for name in ("GPL-3.0", "LGPL-2.1", "MPL-2.0")},
    }
    found = scan_licences(spark.createDataFrame(list(files.items()), "doc_id string, text string"))
    assert {(r["doc_id"], r["licence"]) for r in found.where("unit = 'document'").collect()} == {(x, x) for x in files}


def test_many_languages_keep_the_model_small(spark):
    # every invented language has syllables of its own, in letters of one alphabet
    draw = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    syllables = {f"l{i:02}": ["".join(draw.choices(letters, k=3)) for _ in range(12)] for i in range(40)}

    def text(lang):
        return " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(60))

    train = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(12)], "text string, lang string")
    model = fit_languages(train)
    entries = sum(len(gains) for table in (model.words, model.groups) for gains in table.values())
    assert entries < 2.5 * (len(model.words) + len(model.groups))
    test = spark.createDataFrame([(lang, text(lang)) for lang in syllables for _ in range(3)], "lang string, text string")
    assert all(r["lang_pred"] == r["lang"] for r in predict_languages(test, model).collect())


def test_scores_match_a_plain_sum(spark):
    rows = [(invented_text(lang, i * 2 + k), lang) for i in range(30) for k, lang in enumerate(SYLLABLES)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [*(t for t, _ in rows[:6]), "ka Stru-lo 12", "xx", "ka " * 5000]
    found = predict_languages(spark.createDataFrame([(t, t) for t in texts], "a string, text string").repartition(2), model)
    for r in found.collect():
        total = dict.fromkeys(range(2), 0.0)
        for word in re.findall(r"[^\W\d_]+", r["a"].lower()):
            for language, gain in model.score(word):
                total[language] += gain
        best = max(total, key=lambda i: (total[i], -i))
        assert r["lang_pred"] == model.languages[best]
        assert abs(r["score"] - 1 / sum(np.exp(x - total[best]) for x in total.values())) < 1e-9


@needs_vocabulary
def test_empty_tables_give_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert predict_languages(none.select("doc_id", "text"), fit_languages(none)).count() == 0
    assert context_limits(length_histogram(none, tokenizer_path())).count() == 0
    write_token_files(none, str(tmp_path / "none"), tokenizer_path())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
