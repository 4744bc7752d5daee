"""One query per operator: each reads its table under ``root`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontaminate,
    filter_audit,
    language_id,
    near_dedup,
    neighbours,
    packing,
    personal_data,
    quality,
    suffix_dedup,
    templates,
    url_filter,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(_table(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that occur earlier in the corpus, and a digest of what is left."""
    return suffix_dedup.remove_repeats(_table(spark, root, "documents")).drop("kept_text")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that benchmark passages cover."""
    return decontaminate.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that models don't learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that aren't held out."""
    docs = _table(spark, root, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the token pieces of every document lie in packed sequences."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    pages = _table(spark, root, "pages")
    return url_filter.judge_urls(pages, url_filter.page_links(pages))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


#: Documents that score at least this much count as good.
GOOD_QUALITY = 0.7


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model of the labels that aren't held out."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return templates.extract_main_text(_table(spark, root, "pages"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans as text."""
    docs = _table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    plain = F.filter("found", lambda s: ~s["added"])

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *map(number, personal_data.KINDS),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


#: Micro-batches in which the filter audit reads the documents' files.
AUDIT_BATCHES = 4
#: Documents for each group of texts in the audit's state.
DOCUMENTS_PER_GROUP = 20_000


def filter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes in every order, for every language."""
    docs = _table(spark, root, "documents")
    files = max(1, -(-len(docs.inputFiles()) // AUDIT_BATCHES))
    # As a pattern, the path may be a single file as well as a folder.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", files).parquet(f"{root}/[d]ocuments.parquet")
    groups = docs.count() // DOCUMENTS_PER_GROUP + 32
    return filter_audit.filter_orders(filter_audit.failure_counters(stream, _table(spark, root, "labels"), groups))
