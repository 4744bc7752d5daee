"""How corpus filters overlap: what each removes in every order in which they could run.

Documents arrive as a stream of files.  For every text the stream's state keeps the smallest
id seen so far.  When a smaller one arrives, the earlier document becomes a copy: its entry is taken
back from the counters of its part and entered anew.  The signed entries add up to one counter
for every set of failed filters, and all orders are worked out from those counters.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .batches import prepare

#: The filters in the order of their bits in a mask of failures.
FILTERS = "ABCDE"
#: The bit of the filter that drops copies; only the state can tell it.
COPY = 16
#: Groups of texts that share one entry of the state.
TEXT_GROUPS = 256
#: Documents of a partition that are counted together before they are shuffled.
_COUNTED_TOGETHER = 50_000

_ROWS = "text_group long, text binary, part string, mask int, good boolean, toxic boolean, doc_id long, n long, n_first long"
_ENTRIES = "part string, mask int, good boolean, toxic boolean, n long"


def failed_filters(text: Column) -> Column:
    """The bits of the filters A to D that a text fails; NULL counts as empty.

    A: under 200 words.  B: less than half of the words are distinct.  C: over 3 % of the characters are A-Z.
    D: holds one of ``#$%&*|``.  Words are divided by white space, and case counts.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _count_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all copies of a text in one part and with the same labels, so that a common text isn't shuffled row by row."""
    keys = ["text_group", "text", "part", "mask", "good", "toxic"]

    def counted(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).to_pandas().astype({"doc_id": "Int64"})
        by_key = rows.groupby(keys, sort=False, dropna=False)["doc_id"]
        rows["at_first"] = (rows["doc_id"] == by_key.transform("min")).fillna(True)
        out = rows.groupby(keys, sort=False, dropna=False).agg(doc_id=("doc_id", "min"), n=("mask", "size"), n_first=("at_first", "sum"))
        return pa.RecordBatch.from_pandas(out.reset_index(), schema=schema, preserve_index=False)

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _ROWS.split(","))])
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= _COUNTED_TOGETHER:
            yield counted(held)
            held, n = [], 0
    if n:
        yield counted(held)


def _enter(_: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Signed counter entries for new documents, given the smallest id of every text before."""
    # For each text: its smallest id, and the documents under that id by part, mask and labels.
    texts: dict[bytes, tuple[int, Counter]] = pickle.loads(state.get[0]) if state.exists else {}
    entries: Counter = Counter()

    def enter(kinds: Counter, copy: bool, sign: int = 1) -> None:
        for (part, mask, *labels), n in kinds.items():
            entries[part, mask | copy * COPY, *labels] += sign * n

    for frame in frames:
        for row in frame.itertuples(index=False):
            kind = (row.part, row.mask, row.good, row.toxic)
            enter(Counter({kind: row.n - row.n_first}), copy=True)
            new = Counter({kind: row.n_first})
            if pd.isna(row.doc_id):
                enter(new, copy=False)
                continue
            smallest, first = texts.get(row.text, (row.doc_id, Counter()))
            if row.doc_id > smallest:
                enter(new, copy=True)
                continue
            if row.doc_id < smallest:
                enter(first, copy=False, sign=-1)
                enter(first, copy=True)
                first = Counter()
            enter(new, copy=False)
            texts[row.text] = (row.doc_id, first + new)
    state.update((pickle.dumps(texts),))
    yield pd.DataFrame([(*kind, n) for kind, n in entries.items() if n], columns=[c.split()[0] for c in _ENTRIES.split(",")])


def failure_counters(docs: DataFrame, labels: DataFrame, text_groups: int = TEXT_GROUPS) -> DataFrame:
    """(part, mask, good, toxic, n): documents of each part by the set of filters that they fail and by label.

    ``docs`` is a stream with doc_id, text and lang; all of its files are processed in micro-batches, then it ends.
    ``mask`` adds the bits of ``failed_filters`` and COPY for a text that a smaller doc_id also has.  A NULL
    lang is the part ``''``.  Documents without an id are no copies and have none; rows that repeat an id
    aren't copies of each other.  ``labels`` may repeat an id; then a mark in any of its rows counts.
    The texts of one of the ``text_groups`` must fit one task's memory, at about 200 bytes for each distinct text.
    """
    spark = docs.sparkSession
    prepare(spark)
    marks = (
        labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
        .where("good OR toxic").checkpoint()
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(
        F.pmod(F.xxhash64(text), F.lit(text_groups)).alias("text_group"), F.unhex(F.md5(text.cast("binary"))).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), failed_filters(F.col("text")).alias("mask"), F.col("doc_id").cast("long").alias("doc_id"),
    )
    marked = judged.join(marks, "doc_id", "left").select(
        "text_group", "text", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), "doc_id"
    )
    folder = run_dir(spark, "filter-audit")
    query = (
        marked.mapInArrow(_count_together, _ROWS)
        .groupBy("text_group").applyInPandasWithState(_enter, _ENTRIES, "texts binary", "append", "NoTimeout")
        .writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
        .option("checkpointLocation", f"{folder}/progress").start(f"{folder}/entries")
    )
    query.awaitTermination()
    entries = spark.read.schema(_ENTRIES).parquet(f"{folder}/entries")
    return entries.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(counters: DataFrame) -> DataFrame:
    """What every filter does in every order of the filters, for each part of ``counters`` (see ``failure_counters``).

    One row per part, ``filter_order`` and ``step``: the documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing
    its filter, but gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``, the documents that its filter removes summed over all orders.
    """
    spark = counters.sparkSession
    steps = [
        ("".join(order), i + 1, sum(1 << FILTERS.index(f) for f in order[:i]), 1 << FILTERS.index(order[i]))
        for order in permutations(FILTERS) for i in range(len(FILTERS))
    ]
    places = F.array(*(F.struct(F.lit(b).alias("before"), F.lit(own).alias("own")) for b, own in sorted({s[2:] for s in steps})))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    # Of the failed filters, each is the first one in an equal share of the orders.
    orders = F.floor(F.lit(len(steps) // len(FILTERS)) / F.bit_count("mask"))

    def total(which: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(which, F.col("n") * weight).otherwise(0))

    worked_out = (
        counters.select("*", F.explode(places).alias("place")).select("*", "place.*")
        .groupBy("part", "before", "own").agg(
            total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
            total(F.col("mask") == F.col("own")).alias("unique_fails"),
            total(fails & ~gone & F.col("good")).alias("good_lost"), total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
            total(fails, orders).alias("shapley"),
        )
    )
    all_steps = spark.createDataFrame(steps, "filter_order string, step int, before int, own int")  # always 600 rows
    return worked_out.join(F.broadcast(all_steps), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
