"""Domain-neutral relational operators built from DataFrame primitives.

Each operator is a pure function of DataFrames that returns a lazy DataFrame, so
the whole model composes into one plan that Catalyst optimizes end to end.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import year_number
from ..session import shared_dir


def latest_snapshot(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "inserted_at",
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the newest by ``order_by``.

    NULL times sort as the oldest, so a key whose times are all NULL still keeps
    a row.  Ties on the newest time are broken by the remaining columns in
    descending order (NULLs last), which makes the pick deterministic for any
    input order and partitioning.  ``row_number() == 1`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so a key with many snapshots is
    reduced map-side.
    """
    if tie_breakers is None:
        tie_breakers = [c for c in df.columns if c not in keys and c != order_by]
    w = Window.partitionBy(*keys).orderBy(
        F.col(order_by).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_breakers]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_rows(df: DataFrame, keys: Sequence[str], order_by: str = "inserted_at") -> DataFrame:
    """Keep one whole row per key, the newest by ``order_by``, of a wide table that is read from files.

    The pick sorts keys, times and row positions only.  The few rows that lose are then taken out of the table by their
    position, so rows with many columns are neither sorted nor, while the losers are few enough to be broadcast,
    shuffled.  NULL times are the oldest; of equally new rows any one stays, and retries keep the same.
    """
    placed = df.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(), "_file", "_row")
    losers = placed.select(*keys, order_by, "_file", "_row").withColumn("_rn", F.row_number().over(newest_first)).where("_rn > 1")
    return placed.join(losers.select("_file", "_row"), ["_file", "_row"], "left_anti").select(*df.columns)


def union_editions(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack yearly editions by column name; a column missing from an edition is NULL there.

    Duplicates are kept.  Binding by name (never by position) is what protects
    against editions whose headers were reordered.  A column that editions store
    under different types is stacked as text, so no value is lost to a cast.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no editions to stack")
    types: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType)
    mixed = {c for c, t in types.items() if len(t) > 1}
    if mixed:
        frames = [df.withColumns({c: F.col(c).cast("string") for c in df.columns if c in mixed}) for df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def year_window(df: DataFrame, years: Sequence[str], keep_null: bool = False, year_col: str = "nu_ano_censo") -> DataFrame:
    """Keep the listed census years, and NULL years when ``keep_null``.

    On a year-partitioned table the predicate becomes a partition filter.
    """
    cond = F.col(year_col).isin(*years)
    if keep_null:
        cond = cond | F.col(year_col).isNull()
    return df.where(cond)


def gate_to_year(df: DataFrame, cols: Sequence[str], current_year: str, year_col: str = "nu_ano_censo") -> DataFrame:
    """NULL the given columns outside the current year (NULL years included); drops no rows."""
    return df.withColumns({c: F.when(F.col(year_col) == current_year, F.col(c)) for c in cols})


def recent_years(df: DataFrame, n_years: int, year_col: str = "nu_ano_censo") -> DataFrame:
    """The ``n_years`` greatest distinct non-NULL years of ``df`` as a one-column frame.

    The result holds at most ``n_years`` rows, so it is safe to broadcast.
    """
    return (
        df.select(year_col)
        .where(F.col(year_col).isNotNull())
        .distinct()
        .orderBy(F.col(year_col).desc())
        .limit(n_years)
    )


def rolling_window(df: DataFrame, years: DataFrame, keep_null: bool = False, year_col: str = "nu_ano_censo") -> DataFrame:
    """Keep rows whose year is in ``years`` (a small frame from :func:`recent_years`)."""
    kept = df.join(F.broadcast(years), year_col, "left_semi")
    if keep_null:
        kept = kept.unionByName(df.where(F.col(year_col).isNull()))
    return kept


# Buckets that rows with an unmatchable (NULL) or hot join key are spread over.
SALT_BUCKETS = 64


def row_bucket(cols: Sequence[str], buckets: int = SALT_BUCKETS) -> Column:
    """A deterministic bucket in ``[0, buckets)`` from a hash of the given columns.

    Hash only columns the plan reads anyway (an id and a year): a hash of every
    column would stop Spark from pruning the unused ones from the scan.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))


def spread_salt(keys_matchable: Column, cols: Sequence[str], buckets: int = SALT_BUCKETS) -> Column:
    """Join salt: 0 where the key can match, else a deterministic bucket from ``cols``.

    A shuffled join sends all rows with one key value to one reducer.  Rows that
    can never match (a NULL key) gain a spread salt, and since the lookup side
    carries salt 0 only, they still match nothing.  The bucket is a hash of the
    row's values, so a retried task routes every row exactly as the first attempt did.
    """
    return F.when(keys_matchable, F.lit(0)).otherwise(row_bucket(cols, buckets))


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_keys: Sequence[str] | None = None,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Left outer equi-join on ``keys`` that keeps NULL-key rows from piling onto one reducer.

    Every matching lookup row yields its own output row, as in a plain left join;
    rows with a NULL key part match nothing and come back with NULL lookup
    columns.  Those rows get a spread salt (see :func:`spread_salt`), which is the
    difference from a plain join: with years or groups that are mostly NULL, a
    plain shuffled join would send most of the table to one task.  When the
    lookup side is small, AQE turns the join into a broadcast and the salt is inert.
    ``salt_cols`` (default: the row-identity columns ``cod_ies`` and
    ``nu_ano_censo`` where present, else every column) feed the salt hash.
    """
    right_keys = list(right_keys or keys)
    r = right.select(
        *[F.col(rk).alias(k) for k, rk in zip(keys, right_keys)],
        *[c for c in right.columns if c not in right_keys],
    ).withColumn("_salt", F.lit(0))
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    if salt_cols is None:
        salt_cols = [c for c in ("cod_ies", "nu_ano_censo") if c in left.columns] or left.columns
    lft = left.withColumn("_salt", spread_salt(complete, salt_cols))
    return lft.join(r, [*keys, "_salt"], "left").drop("_salt")


def blend(
    primary: DataFrame,
    secondary: DataFrame,
    measures: Mapping[str, Column],
    keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Bring secondary measures to the primary's grain without multiplying it.

    The secondary is filtered, aggregated to one row per key, and only then
    left-joined, so every primary row is kept exactly once and unmatched measures
    are NULL.  The aggregation runs partially before the shuffle (map-side
    combine), which absorbs keys that hold a large share of the secondary rows.
    """
    sec = secondary if where is None else secondary.where(where)
    agg = sec.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])
    return lookup_join(primary, agg, keys)


def previous_year_values(
    df: DataFrame,
    series: Sequence[str],
    values: Mapping[str, str],
    year_col: str = "nu_ano_censo",
) -> DataFrame:
    """Add, per series, each value of the immediately preceding year (NULL across a gap).

    ``values`` maps output name to source column.  Expects one row per series and
    year.  The frame ``RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING`` on the integer
    year looks exactly one year back, where ``lag`` would step over a missing year.
    A NULL series value is a series of its own.
    """
    w = Window.partitionBy(*series).orderBy(year_number(year_col)).rangeBetween(-1, -1)
    return df.withColumns({out: F.max(F.col(src)).over(w) for out, src in values.items()})


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """Add a SQL ``RANK()`` (ties share, next rank skips) within each group."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*groups).orderBy(*order)).cast("bigint"))


def drill_courses(institutions: DataFrame, courses: DataFrame, attrs: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Courses of chosen institution rows, carrying only the chosen descriptive ``attrs``.

    One row per pair of a course row and a chosen row with equal keys; no
    institution metric is carried, so course measures are never multiplied into
    institution totals.
    """
    return split_join(courses, institutions.select(*keys, *attrs), list(keys), spread_by="co_curso")


def split_join(facts: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str, share: float = 0.01, parts: int = 16) -> DataFrame:
    """Inner join in which no task gets all rows of a key that holds more than ``share`` of ``facts``.

    The rows of such keys are spread over ``parts`` tasks by ``spread_by``, and only their few lookup rows are
    repeated for each.  There are at most ``1 / share`` such keys, so their list is small at any scale.
    """
    shares = facts.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    limit = shares.agg((F.sum("_n") * share).alias("_limit")).first()["_limit"]
    hot = F.broadcast(shares.where(F.col("_n") > F.lit(limit)).select(*keys, F.lit(True).alias("_hot")))
    bucket = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(parts))).otherwise(0).cast("int")
    buckets = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    left = facts.join(hot, keys, "left").withColumn("_part", bucket).drop("_hot")
    right = lookup.join(hot, keys, "left").withColumn("_part", F.explode(buckets)).drop("_hot")
    return left.join(right, [*keys, "_part"]).drop("_part")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n over the whole frame in ``order`` without moving it into one task.

    Rows are range-partitioned on ``order`` and numbered within each range; each
    range then adds the row count of the ranges before it.  The per-range counts
    hold one row per partition, so they are safe to broadcast.  The numbered
    ranges are checkpointed once so both uses see the same partitioning.
    ``order`` must be a total order (end it with a unique column).
    """
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))).checkpoint()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_part", "_local", "_offset")
