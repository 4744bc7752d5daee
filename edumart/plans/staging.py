"""Public-data staging: census history with the registry attached, and pass-through courses.

Staging reads public sources only; commercial feeds enter at the overlay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import latest_snapshot, lookup_join, newest_rows
from ..schemas import (
    COURSE_COLUMNS,
    COURSE_HEADLINE,
    CURRENT_YEAR,
    GATED_REGISTRY_COLUMNS,
    INSTITUTION_SCHEMA,
    REGISTRY_SCHEMA,
    STAGE_INSTITUTION_COLUMNS,
)

REGISTRY_TIE_BREAKERS = [f.name for f in REGISTRY_SCHEMA.fields if f.name not in ("cod_ies", "inserted_at")]
INSTITUTION_TIE_BREAKERS = [f.name for f in INSTITUTION_SCHEMA.fields if f.name not in ("cod_ies", "nu_ano_censo", "inserted_at")]
COURSE_TIE_BREAKERS = [c for c in COURSE_COLUMNS if c not in ("cod_ies", "co_curso", "nu_ano_censo", "inserted_at")]


def current_registry(registry: DataFrame) -> DataFrame:
    """Newest registry snapshot of every institution, registry-only ones included.

    NULL export times count as the oldest; ties on the newest time are broken by
    the other columns, descending.
    """
    return latest_snapshot(registry, ["cod_ies"], "inserted_at", REGISTRY_TIE_BREAKERS)


def stage_institutions(census: DataFrame, registry: DataFrame, current_year: str = CURRENT_YEAR) -> DataFrame:
    """All census institution history with the latest registry snapshot on current-year rows.

    One row out per census row.  The 14 registry columns carry the snapshot only
    where the census year equals ``current_year``; older years, NULL years and
    institutions without a snapshot get NULL there.  Registry-only institutions
    produce no rows.  Only current-year rows meet the registry join; the rest of
    the history never enters that shuffle.
    """
    staged = attach_registry(census, current_registry(registry), current_year)
    return staged.select(*STAGE_INSTITUTION_COLUMNS)


def attach_registry(census: DataFrame, latest: DataFrame, current_year: str = CURRENT_YEAR) -> DataFrame:
    """Add the 14 registry columns of the latest snapshot to current-year census rows.

    Only current-year rows carry a join key, so older history matches nothing
    and is spread evenly by the lookup join instead of meeting the registry;
    their registry columns are NULL.
    """
    lookup = latest.select(F.col("cod_ies").alias("_registry_key"), *GATED_REGISTRY_COLUMNS)
    keyed = census.withColumn("_registry_key", F.when(F.col("nu_ano_censo") == current_year, F.col("cod_ies")))
    return lookup_join(keyed, lookup, ["_registry_key"]).drop("_registry_key")


def stage_courses(raw: DataFrame) -> DataFrame:
    """All census course history as it is: every column (extras too), year and repeat."""
    return raw.select("*")


def institution_quality_index(raw: DataFrame) -> DataFrame:
    """Quality index per institution and index year as published; repeats kept."""
    return raw.select("cod_ies", "ano_igc", "igc_continuo", "igc_faixa")


def course_latest_load(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Newest load of each (institution, course, census year), NULL year a key of its own.

    Exact repeated rows collapse; of different rows sharing the newest load time one stays whole.
    With ``columns`` only those are read, shuffled and returned besides the key and the load time, and
    they break ties, so where different rows share the newest load it may be another one.
    """
    keys = ["cod_ies", "co_curso", "nu_ano_censo"]
    if columns is None:
        return newest_rows(raw, keys)
    ties = [c for c in columns if c not in (*keys, "inserted_at")]
    return latest_snapshot(raw.select(*keys, "inserted_at", *ties), keys, "inserted_at", ties)


def institution_latest_load(raw: DataFrame) -> DataFrame:
    """Newest load of each (institution, census year), all 30 columns unchanged."""
    return latest_snapshot(raw, ["cod_ies", "nu_ano_censo"], "inserted_at", INSTITUTION_TIE_BREAKERS)


# ------------------------------------------------------------------ reference SQL
def _order_desc(cols: Sequence[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


# Newest registry snapshot per institution (DuckDB).
CURRENT_REGISTRY_CTE = f"""
current_registry AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cod_ies ORDER BY inserted_at DESC NULLS LAST, {_order_desc(REGISTRY_TIE_BREAKERS)}) AS rn
    FROM registry_snapshots) WHERE rn = 1
)"""

# Census history with the snapshot on current-year rows (DuckDB).
STAGE_INSTITUTIONS_CTE = (
    CURRENT_REGISTRY_CTE
    + """,
stage_institutions AS (
  SELECT """
    + ",\n         ".join(
        f"CASE WHEN c.nu_ano_censo = '{CURRENT_YEAR}' THEN r.{col} END AS {col}" if col in GATED_REGISTRY_COLUMNS else f"c.{col}"
        for col in STAGE_INSTITUTION_COLUMNS
    )
    + """
  FROM census_institutions c LEFT JOIN current_registry r ON r.cod_ies = c.cod_ies
)"""
)

CURRENT_REGISTRY_SQL = "WITH " + CURRENT_REGISTRY_CTE + "\nSELECT * FROM current_registry"

STAGE_INSTITUTIONS_SQL = "WITH " + STAGE_INSTITUTIONS_CTE + "\nSELECT * FROM stage_institutions"

INSTITUTION_QUALITY_INDEX_SQL = "SELECT cod_ies, ano_igc, igc_continuo, igc_faixa FROM quality_index"

STAGE_COURSES_SQL = "SELECT " + ", ".join(COURSE_HEADLINE) + " FROM census_courses"

def course_latest_load_cte(*columns: str) -> str:
    """Newest load per course-year (DuckDB), ties broken by ``columns``; NULL years are a key."""
    return f"""
course_latest_load AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cod_ies, co_curso, nu_ano_censo ORDER BY inserted_at DESC NULLS LAST, {_order_desc(columns)}) AS rn
    FROM census_courses) WHERE rn = 1
)"""


COURSE_LATEST_LOAD_SQL = "WITH " + course_latest_load_cte(*COURSE_TIE_BREAKERS) + "\nSELECT " + ", ".join(COURSE_HEADLINE) + " FROM course_latest_load"

INSTITUTION_LATEST_LOAD_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cod_ies, nu_ano_censo ORDER BY inserted_at DESC NULLS LAST, {_order_desc(INSTITUTION_TIE_BREAKERS)}) AS rn
  FROM census_institutions) WHERE rn = 1
"""


def registry_change_history(registry: DataFrame) -> DataFrame:
    """Validity history of each institution's registry status, legal entity and tax id.

    Tracked values: status trimmed and upper-cased, the legal entity, and the tax
    id reduced to digits.  A new version starts at the first snapshot and at each
    snapshot whose tracked values differ (NULL equals NULL) from the one before.
    Tracked states are made distinct first (a partial aggregate before the
    shuffle), so repeated copies of one export collapse map-side; the window
    then sees one row per institution and distinct export state.
    """
    from pyspark.sql import Window

    from ..functions.columns import normalize_tax_id, trimmed_upper

    tracked = (
        registry.where(F.col("inserted_at").isNotNull())
        .select(
            "cod_ies",
            "inserted_at",
            trimmed_upper("situacao_ies").alias("situacao"),
            "cod_mantenedora",
            normalize_tax_id("company_tax_id").alias("tax_id"),
        )
        .distinct()
    )
    values = ["situacao", "cod_mantenedora", "tax_id"]
    w = Window.partitionBy("cod_ies").orderBy(
        F.col("inserted_at").asc(), *[F.col(c).asc_nulls_first() for c in values]
    )
    prev = [F.lag(c).over(w) for c in values]
    first = F.row_number().over(w) == 1
    changed = first
    for c, p in zip(values, prev):
        changed = changed | ~F.col(c).eqNullSafe(p)
    versions = tracked.withColumn("_new", changed).where(F.col("_new"))
    wv = Window.partitionBy("cod_ies").orderBy(F.col("inserted_at").asc(), *[F.col(c).asc_nulls_first() for c in values])
    return versions.select(
        "cod_ies",
        F.col("inserted_at").alias("valid_from"),
        F.lead("inserted_at").over(wv).alias("valid_to"),
        *values,
    )


REGISTRY_CHANGE_HISTORY_SQL = """
WITH t AS (
  SELECT DISTINCT cod_ies, inserted_at, upper(trim(situacao_ies)) AS situacao, cod_mantenedora,
         regexp_replace(company_tax_id, '[^0-9]', '', 'g') AS tax_id
  FROM registry_snapshots WHERE inserted_at IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(situacao) OVER w AS p1, lag(cod_mantenedora) OVER w AS p2, lag(tax_id) OVER w AS p3
  FROM t WINDOW w AS (PARTITION BY cod_ies ORDER BY inserted_at ASC, situacao ASC NULLS FIRST,
                      cod_mantenedora ASC NULLS FIRST, tax_id ASC NULLS FIRST)
)
SELECT cod_ies, inserted_at AS valid_from,
       lead(inserted_at) OVER (PARTITION BY cod_ies ORDER BY inserted_at ASC, situacao ASC NULLS FIRST,
                               cod_mantenedora ASC NULLS FIRST, tax_id ASC NULLS FIRST) AS valid_to,
       situacao, cod_mantenedora, tax_id
FROM o
WHERE rn = 1 OR situacao IS DISTINCT FROM p1 OR cod_mantenedora IS DISTINCT FROM p2 OR tax_id IS DISTINCT FROM p3
"""
