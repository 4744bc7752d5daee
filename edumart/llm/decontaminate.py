"""Benchmark passages in training documents, found through a positional inverted index.

The index holds, for the test items' rare words, where each occurs in the training
documents.  For every test window the lists of its two rarest words are shifted by
the words' places in the item and intersected, so only documents where both stand at
the right distance are compared word by word.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import prepare


#: Consecutive item words that count as contamination; a shorter item counts whole.
WINDOW_WORDS = 10
#: Tables of at most this many short rows are broadcast; larger ones are joined by shuffles.
BROADCAST_ROWS = 100_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for NULL."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _sized(df: DataFrame) -> DataFrame:
    """A table marked for broadcast if it was counted to be short."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def index_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, pos): every place where one of ``terms`` (term) occurs in the documents."""
    return docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("pos", "term")).join(
        _sized(terms.select("term").distinct()), "term"
    )


def _items(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, item_id, words, width) of every item that has words; ``item`` tells repeated ids apart."""
    return (
        benchmark.select("item_id", "text", words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select(F.xxhash64("item_id", "text").alias("item"), "item_id", "words", F.least(F.size("words"), F.lit(window)).alias("width"))
        .dropDuplicates(["item"])
    )


def _anchors(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item, item_pos, term): the two rarest words of every window of every item."""
    places = items.select("item", "width", F.posexplode("words").alias("item_pos", "term"))
    seen = (
        docs.select(F.explode(words_of(F.col("text"))).alias("term"))
        .join(_sized(places.select("term").distinct()), "term")
        .groupBy("term").agg(F.count("*").alias("n"))
    )
    counted = places.join(seen, "term", "left").select("item", "item_pos", "term", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "item_pos", "term").alias("rarity"))
    listed = counted.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("item_pos", "rarity"))).alias("places"))
    return (
        items.select("item", "width").join(listed, "item")
        .select("item", F.explode(F.expr("""
            flatten(transform(sequence(0, size(places) - width),
                s -> slice(array_sort(transform(slice(places, s + 1, width), p -> p.rarity)), 1, 2)))""")).alias("rare"))
        .select("item", "rare.item_pos", "rare.term").distinct()
    )


def _alignments(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """(doc_id, item, item_pos, shift): anchor words in documents, as the place where the item would begin."""
    return index_postings(docs, anchors).join(_sized(anchors), "term").select(
        "doc_id", "item", "item_pos", (F.col("pos") - F.col("item_pos")).alias("shift")
    )


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item_id, start, width): each place where a window of an item occurs in a document."""
    prepare(docs.sparkSession)
    items = _items(benchmark, window).checkpoint()
    anchors = _anchors(docs, items).checkpoint()
    candidates = (
        _alignments(docs, anchors)
        .groupBy("doc_id", "item", "shift").agg(F.count_distinct("item_pos").alias("n"))
        .join(_sized(items.select("item", "width")), "item")
        .where(F.col("n") >= F.least("width", F.lit(2)))
        .select("doc_id", "item", "shift").checkpoint()
    )
    texts = (
        docs.select("doc_id", "text").join(_sized(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
        .select("doc_id", words_of(F.col("text")).alias("doc_words"))
    )
    same = F.expr("""
        filter(sequence(greatest(0, -shift), least(size(words), size(doc_words) - shift) - width),
            s -> slice(doc_words, shift + s + 1, width) = slice(words, s + 1, width))""")
    return (
        candidates.join(texts, "doc_id").join(items.select("item", "item_id", "words", "width"), "item")
        .where("least(size(words), size(doc_words) - shift) - width >= greatest(0, -shift)")
        .select("doc_id", "item_id", "shift", "width", F.explode(same).alias("s"))
        .select("doc_id", "item_id", (F.col("shift") + F.col("s")).alias("start"), "width")
        .distinct()
    )


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slack: int = 5, share: float = 0.8, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item_id): documents that hold most of an item's rare words in nearly their order.

    At least ``share`` of the item's rare words must stand within ``slack`` words of their
    places, so passages with words put in, left out or replaced are found.
    """
    prepare(docs.sparkSession)
    items = _items(benchmark, window).checkpoint()
    anchors = _anchors(docs, items).checkpoint()
    near = Window.partitionBy("doc_id", "item").orderBy("shift").rangeBetween(0, slack)
    needed = anchors.groupBy("item").agg(F.count("*").alias("needed"))
    return (
        _alignments(docs, anchors).withColumn("found", F.size(F.collect_set("item_pos").over(near)))
        .groupBy("doc_id", "item").agg(F.max("found").alias("found"))
        .join(needed, "item").where(F.col("found") >= share * F.col("needed"))
        .join(items.select("item", "item_id"), "item").select("doc_id", "item_id").distinct()
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) of every document.

    A word is hit if it lies in any occurrence of a window of ``window`` consecutive words of
    an item.  ``n_items`` counts items with such windows; ``items_sha256`` is the digest of their
    ids, sorted as text and joined by commas.  NULL or empty texts have no words, and items without
    words match nothing.  Rows that repeat a doc_id share what is found in any of them.
    """
    found = phrase_matches(docs, benchmark, window).checkpoint()
    ends = F.col("start") + F.col("width")
    before = Window.partitionBy("doc_id").orderBy("start", "width").rowsBetween(Window.unboundedPreceding, -1)
    hit = (
        found.select("doc_id", "start", "width").distinct()
        .withColumn("until", F.coalesce(F.max(ends).over(before), F.lit(0)))
        .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), ends - F.greatest("start", "until"))).alias("n_hit"))
    )
    items = (
        found.select("doc_id", F.col("item_id").cast("string").alias("item_id")).distinct()
        .groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(hit.join(items, "doc_id", "left"), "doc_id", "left")
        .select(
            "doc_id", "n_words",
            F.least("n_words", F.coalesce("n_hit", F.lit(0))).cast("long").alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", none), ",").cast("binary"), 256).alias("items_sha256"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
