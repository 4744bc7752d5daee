"""Every stage of the corpus pipeline on small documents made up here, odd rows included."""


import numpy as np
import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(8)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(5000)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_texts_without_letters_go(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = table(spark, [(-1, None), (-2, "12 ½"), (-3, "the thing is")])
    found = pipeline.identify_languages(spark, docs.unionByName(odd), sf0001)
    assert found.columns == docs.columns
    assert {r.doc_id for r in found.where("doc_id < 0").collect()} == {-3}
    assert found.join(docs, ["doc_id", "lang"]).count() > 0.9 * docs.count()


def test_one_near_copy_stays_and_unlike_texts_too(spark, words):
    a, b, c, d = (" ".join(words[i : i + 60]) for i in (0, 100, 200, 300))
    rows = [(5, a), (9, a), (3, a + " end"), (7, b), (7, c), (7, c), (None, d), (None, d), (None, b), (8, ""), (10, None)]
    found = pipeline.keep_one_of_near_copies(spark, table(spark, rows), "")
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted([(3, a + " end"), (7, b), (7, c), (None, d), (8, ""), (10, None)], key=str)


def test_repeated_strings_are_cut(spark, words):
    passage, own = " ".join(words[:40]), [" ".join(words[i : i + 30]) for i in (1000, 2000, 3000)]
    found = pipeline.cut_repeated_strings(spark, table(spark, [(1, f"{own[0]}x {passage}"), (2, f"{own[1]}y {passage}"), (3, own[2]), (4, passage)]), "")
    texts = {r.doc_id: r.text.strip() for r in found.collect()}
    assert texts == {1: f"{own[0]}x {passage}", 2: f"{own[1]}y", 3: own[2]}
    assert all(r.n_chars == len(r.text) for r in found.collect())


def test_documents_with_benchmark_passages_go(spark, sf0001, words):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("text IS NOT NULL").first().text
    docs = table(spark, [(1, f"{words[0]} {item} {words[1]}"), (2, " ".join(words[:50])), (None, " ".join(words[50:90])), (3, None)])
    assert ids(pipeline.drop_contaminated(spark, docs, sf0001)) == [2, 3, None]


def test_the_whole_pipeline_packs_what_is_left(spark, sf0001):
    packed = pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
