"""Document statistics, quality models, mixing, licenses and token ids on texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from barwise.llm import boosting, licenses, mixing, pieces, rules, statistics
from barwise.llm.words import flat

SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [None, "", " \n\t", "a", "é è\nè é\nx\nx\n x\n", "w " * 7, "w " * 20, "a b c d e f g h\n" * 3, "#*$ %&|<>", "long " * 50_000]


def counts_by_hand(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    again = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_equal_plain_loops():
    pick = random.Random(4)
    texts = ODD + ["".join(pick.choice("ab# \n\té") for _ in range(pick.randint(0, 400))) for _ in range(200)]
    found = statistics.compute(pa.array(texts, pa.string()))
    rows = zip(*(found.field(c).to_pylist() for c in statistics.COUNTS))
    assert list(rows) == [counts_by_hand(t) for t in texts]
    assert all(np.isfinite(found.field(c).to_numpy()).all() for c in statistics.FEATURES)


def test_lines_with_nearly_equal_hashes_differ(monkeypatch):
    known: dict[bytes, int] = {}
    near = lambda data, starts, ends, fold=False: np.array(
        [known.setdefault(data[a:b].tobytes(), len(known)) for a, b in zip(starts, ends)], np.uint64)
    monkeypatch.setattr(statistics.W, "hashes", near)
    found = statistics.compute(pa.array(["a\nb\nc\nb", "a\nb", "", "c\nc\nc"]))
    assert found.field("n_dup_lines").to_pylist() == [1, 0, 0, 2]


def labelled(spark, n: int = 400):
    """Prose, and lines full of symbols that are labelled 0."""
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("etaoinshr") for _ in range(pick.randint(1, 9)))
    texts = [" ".join(word() + ("###" if k % 4 == 0 else "") for _ in range(60)) + "." for k in range(n)]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], SCHEMA)
    return docs, spark.createDataFrame([(k, int(k % 4 != 0), 0) for k in range(n)], "doc_id long, quality int, toxic int")


def test_classifier_on_held_out_texts(spark):
    docs, labels = labelled(spark)
    scores = boosting.quality_scores(docs, labels, allowed=F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scores) and len(scores) == 100
    assert all(0 <= r.score <= 1 for r in scores)


def test_classifier_scores_odd_texts_without_labels(spark):
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(ODD + ODD)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = boosting.quality_scores(docs, labels).collect()
    assert len(scores) == 2 * len(ODD) and {r.score for r in scores} == {0.5}
    assert boosting.quality_scores(docs.limit(0), labels).count() == 0


def test_rules_reject_what_labels_mark(spark):
    docs, labels = labelled(spark)
    extra = docs.withColumns({"statistics": F.lit(1), "verdict": F.lit("own")})
    kept = rules.keep_good(extra, labels)
    assert kept.columns == extra.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in range(400) if k % 4}


def test_base_rules_apply_without_labels(spark):
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate([*ODD, " ".join(map(str, range(20)))])], SCHEMA)
    judged, name = rules.judge(docs, spark.createDataFrame([], "doc_id long, quality int"))
    found = {r.doc_id: r[name] for r in judged.collect()}
    for k, text in enumerate(ODD):
        n, repeats = counts_by_hand(text)[0], counts_by_hand(text)[4]
        assert found[k].base_failed == (n < 20 or 100 * repeats > 30 * n) and found[k].kept != found[k].base_failed
    assert found[len(ODD)].kept


def test_raking_meets_targets(spark):
    rows = [(s, x, t, 100 * (a + 1) * (b + 2)) for a, s in enumerate("pqr") for b, x in enumerate(["en", "de"]) for t in ("u", "v")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    shares = {"source": {"p": 0.3, "q": 0.3, "r": 0.4}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"u": 0.4, "v": 0.6}}
    targets = {c: spark.createDataFrame(list(v.items()), "value string, share double") for c, v in shares.items()}
    found = mixing.rake(cells, targets, 0.3).toPandas()
    assert (found["wanted"] <= found["tokens"]).all()
    for column, wanted in shares.items():
        sums = found.groupby(column)["wanted"].sum() / found["wanted"].sum()
        assert all(abs(sums[k] - v) < 1e-3 for k, v in wanted.items())


def test_sampling_covers_odd_rows(spark):
    rows = [(k, t, None if k % 3 else "en", "hot" if k % 2 else None) for k, t in enumerate(ODD * 30)] + [(1, "x", "en", "hot")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("mixture", F.lit(0))
    drawn, name = mixing.sample(docs, fraction=0.5)
    found = drawn.select("doc_id", f"{name}.*").toPandas()
    assert len(found) == len(rows) and found["probability"].between(0, 1).all()
    assert abs((found["tokens"] * found["probability"]).sum() / found["tokens"].sum() - 0.5) < 0.05
    assert mixing.keep_sampled(docs).columns == docs.columns
    assert mixing.keep_sampled(docs.limit(0)).count() == 0


def test_licenses_inside_long_texts(spark):
    pick = random.Random(8)
    filler = lambda n: " ".join(f"word{pick.randrange(5000)}" for _ in range(n))
    names = list(licenses.TEMPLATES)
    rows = [(k, f"{filler(pick.randrange(3000))} É {licenses.TEMPLATES[n].upper()}, {filler(50)}") for k, n in enumerate(names)]
    rows += [(100, None), (101, ""), (102, filler(4000)), (103, "released under the new license")]
    found, name = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        got = {m.license: m for m in row[name]}
        if row.doc_id < len(names):
            match = got[names[row.doc_id]]
            span = row.text.encode()[match.start_byte : match.end_byte].decode().lower()
            assert match.containment == 1 and " ".join(span.split()) == " ".join(licenses.TEMPLATES[names[row.doc_id]].split())
        else:
            assert not got
    with pytest.raises(ValueError):
        licenses.Templates({"short": "one two"})


def test_short_license_lines():
    texts = ["All rights reserved.", "é (c) A. All Rights\nReserved. x y z, all rights reserved", "all rights", "Licensed under the MIT License.",
             "all rights are reserved", "reserved all", "rights reserved"]
    data, offsets = flat(pa.array(texts))
    assert licenses.Templates(licenses.TEMPLATES).find(data, offsets) == [
        [("all-rights-reserved", 1, 0, 19)], [("all-rights-reserved", 1, 10, 29), ("all-rights-reserved", 1, 38, 57)], [],
        [("mit-licensed", 1, 0, 30)], [], [], []]
    assert licenses.Templates({"own": "no copying allowed"}).find(data, offsets) == [[]] * len(texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer models")
@pytest.mark.parametrize("chunk", [64, 700])
def test_chunks_give_the_ids_of_the_whole_text(spark, chunk):
    pick = random.Random(chunk)
    texts = [*ODD[:-1], " lead", "trail  ", "x" * 5000, "世界你好" * 300, "▁ ▁▁ a▁b " * 30]
    texts += ["".join(pick.choice("ab the  ing\n,.1é世▁") for _ in range(pick.randint(1, 3000))) for _ in range(25)]
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, model, chunk), model).collect()}
    for k, text in enumerate(texts):
        assert list(found[k].ids) == library.encode(text or "")
        assert found[k].text == (text or "").replace("▁", " ")
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_every_row_keeps_its_ids(spark):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    # long and short texts under equal and null ids, equal rows, and a long run that cannot be cut
    rows = [("a", "one two " * 90), ("a", "one two " * 90), ("a", "three " * 90), (None, "four " * 90), (None, None), (None, "-" * 5000), ("a", "x"), ("a", "x")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id string, text string, K int")
    found = pieces.encode(docs, model, 100).collect()
    want = [(i, tuple(library.encode(t or ""))) for i, t in rows]
    assert sorted(((r.doc_id, tuple(r.ids)) for r in found), key=str) == sorted(want, key=str)


def test_max_plus_products_are_associative():
    rng = np.random.default_rng(2)
    a, b, c = (np.where(rng.random((5, 5)) < 0.3, -np.inf, rng.integers(0, 9, (5, 5))) for _ in range(3))
    assert (pieces.combine(pieces.combine(a, b), c) == pieces.combine(a, pieces.combine(b, c))).all()
