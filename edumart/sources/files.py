"""Edition files: yearly CSV or Parquet editions, stacked by name and validated against a schema.

Each edition is read on its own and the editions are stacked by column name, so
a reordered header or a column added in a later year cannot shift values.
Text editions are read with every column as a string; validation then types
them with ``try_cast`` and quarantines rows whose values fail, naming the column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.relational import union_editions

# CSV options that keep text exactly as published: no trimming, quoted fields
# may hold delimiters and line breaks, an unquoted empty field is NULL.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",  # only an unquoted empty field is NULL; a quoted one is empty text
    "encoding": "UTF-8",
}


def list_edition_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Edition files (or edition folders) directly under ``folder`` whose names end with ``suffix``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().toString() for st in fs.listStatus(root) if st.getPath().getName().endswith(suffix))


def read_edition(
    spark: SparkSession, path: str | Sequence[str], fmt: str = "csv", options: Mapping[str, str] | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """One edition file: CSV as all-string columns (never inferred), Parquet as stored.  Files of one ``schema`` can be read together."""
    if fmt == "csv":
        opts = dict(CSV_TEXT_OPTIONS)
        opts.update(options or {})
        reader = spark.read.options(**opts)
    elif fmt == "parquet":
        reader = spark.read
    else:
        raise ValueError(f"unsupported edition format {fmt!r}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path if isinstance(path, str) else list(path))


def read_yearly_editions(
    spark: SparkSession,
    paths: Sequence[str] | Mapping[str, str],
    fmt: str = "csv",
    year_col: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stack editions by column name; a column missing from an edition is NULL there.

    With a mapping of year to path and ``year_col``, an edition that lacks the
    year column gets it from its key.
    """
    items = paths.items() if isinstance(paths, Mapping) else [(None, p) for p in paths]
    frames = []
    for year, path in items:
        df = read_edition(spark, path, fmt, options)
        if year_col and year is not None and year_col not in df.columns:
            df = df.withColumn(year_col, F.lit(year))
        frames.append(df)
    return union_editions(frames)


def _typed(c: str, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return F.col(c)
    if isinstance(source, T.StringType) and isinstance(target, T.BooleanType):
        # Census flags are published as 0/1 as well as true/false.
        t = F.lower(F.trim(F.col(c)))
        return F.when(t.isin("1", "true", "t", "sim", "s"), F.lit(True)).when(t.isin("0", "false", "f", "nao", "não", "n"), F.lit(False))
    return F.col(c).try_cast(target)


def validate_landing(
    df: DataFrame,
    schema: T.StructType,
    allow_extra: bool = False,
    required: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, rejected) against a declared schema.

    A required column missing from the input raises before anything is written.
    A declared column missing from an edition is NULL.  A non-NULL input value
    that does not convert to its declared type rejects the row; the rejected
    frame keeps the input values as text plus ``rejected_columns`` (every
    failing column, in schema order) and ``rejected_column`` (the first).  Values
    already of their declared type pass unchanged.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    required = list(required) if required is not None else [f.name for f in schema.fields]
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"required columns missing from the input: {missing}")
    typed_cols, failures = [], []
    for f in schema.fields:
        if f.name not in present:
            typed_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        typed = _typed(f.name, present[f.name], f.dataType)
        typed_cols.append(typed.alias(f.name))
        if present[f.name] == f.dataType:
            continue  # can't fail: where every column is like this, no row needs to be read to find that none is rejected
        failures.append(F.when(F.col(f.name).isNotNull() & typed.isNull(), F.lit(f.name)))
    declared = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in declared] if allow_extra else []
    if not failures:
        text = [F.col(c).cast("string").alias(c) for c in df.columns]
        none = [F.lit(None).cast("array<string>").alias("rejected_columns"), F.lit(None).cast("string").alias("rejected_column")]
        return df.select(*typed_cols, *extra), df.where(F.lit(False)).select(*text, *none)
    errors = F.filter(F.array(*failures), lambda x: x.isNotNull())
    checked = df.withColumn("_errors", errors)
    clean = checked.where(F.size("_errors") == 0).select(*typed_cols, *extra)
    rejected = checked.where(F.size("_errors") > 0).select(
        *[F.col(c).cast("string").alias(c) for c in df.columns],
        F.col("_errors").alias("rejected_columns"),
        F.col("_errors")[0].alias("rejected_column"),
    )
    return clean, rejected


def read_yearly_csv(
    spark: SparkSession,
    paths: Sequence[str] | Mapping[str, str],
    year_col: str | None = "nu_ano_censo",
    **options: str,
) -> DataFrame:
    """One CSV read per census edition, all columns as text, stacked by name.

    ``options`` are CSV reader options, for example ``sep=";"`` or
    ``encoding="ISO-8859-1"``.
    """
    return read_yearly_editions(spark, paths, "csv", year_col=year_col, options=options)
