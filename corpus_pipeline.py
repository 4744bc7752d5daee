"""Cleaning a document corpus and packing it for training, in five stages.

Each stage is a function of (spark, docs, root) that returns a DataFrame.  A NULL text is an empty one: it has no
language and goes in the first stage.  ``run``
writes every stage's result as Parquet in the shared folder and hands it to the next,
so a lost executor costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm import decontaminate, language_id, near_dedup, packing, suffix_dedup
from edumart.llm.queries import held_out, tokenizer_file
from edumart.session import run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language, with ``lang`` as predicted; texts without any letter go."""
    model = language_id.train(docs.where(~held_out()))
    found = docs.withColumn("_found", language_id.language_of(F.col("text"), model))
    spoken = found.where(F.col("_found.lang_pred") != language_id.UNDETERMINED)
    return spoken.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id.

    Only rows that repeat both id and text count as one document.  Different texts that share an id, and texts
    without an id, are told apart by their hash, and come after all others when a group's document is chosen.
    """
    text = F.xxhash64("text")
    shared = (
        docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text).alias("_first"), F.max(text).alias("_last"))
        .where("_first <> _last").select("doc_id", "_first")
    )
    by_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + (1 << 62)
    named = docs.join(shared, "doc_id", "left").withColumn(
        "_name", F.when(F.col("doc_id").isNotNull() & F.coalesce(F.col("_first") == text, F.lit(True)), F.col("doc_id")).otherwise(by_hash)
    )
    groups = near_dedup.near_duplicate_groups(named.select(F.col("_name").alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("_name")).distinct()
    return named.join(kept, "_name").dropDuplicates(["_name"]).select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long strings that occur earlier; those of which nothing is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = suffix_dedup.remove_repeats(docs, others=others).where("n_removed = 0 OR trim(kept_text) <> ''")
    return cut.select(
        "doc_id", "others.*", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars")
    ).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    leaks = decontaminate.phrase_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every remaining document's token pieces in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents under ``root`` after all stages."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
