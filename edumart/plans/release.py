"""The yearly release: land every source domain, build the model, and publish both marts only if they keep their contract."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CURRENT_YEAR, KEYS
from ..sources.publish import complete_release, read_table, start_release, write_table
from . import load
from .marts import MODEL_CTES
from .staging import INSTITUTION_LATEST_LOAD_SQL, course_latest_load_cte

#: The tables of a gated release.
RELEASED = ("market_institutions", "market_courses")


class ReleaseHeldBack(Exception):
    """A written release that breaks its contract; the release before it stays current."""


def yearly_release(
    spark: SparkSession, deliveries: Mapping[str, tuple], raw_root: str, landing_root: str, curated_root: str, current_year: str = CURRENT_YEAR
) -> None:
    """Land all domains and publish the curated tables for one current year.

    ``deliveries`` gives each domain's editions and their format (see ``load.refresh_domain``), or a table of
    workbooks and ``"workbooks"``.  The commercial feeds come from ``raw_root``.  A domain that fails leaves the
    others to land, but nothing is published then, so readers keep the release before.
    """
    failures = []
    for domain, (editions, fmt) in deliveries.items():
        try:
            if fmt == "workbooks":
                load.refresh_from_workbooks(spark, domain, editions, landing_root, own_times=True)
            else:
                load.refresh_domain(spark, domain, editions, landing_root, fmt=fmt)
        except Exception as failure:
            failures.append(failure)
    if failures:
        raise ExceptionGroup("domains failed to land", failures)
    load.refresh_commercial_overlay(spark, raw_root, landing_root)
    load.rebuild_curated_layer(spark, load.LandedTables(spark, landing_root), curated_root, current_year)


def key_verdicts(institutions: DataFrame, courses: DataFrame) -> DataFrame:
    """One row per institution and year of either mart: whether its rows can be published, and why not.

    ``n_institution_rows`` counts its different rows in the institution mart, ``n_courses`` its different courses.
    """
    rows = institutions.distinct().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_institution_rows"))
    taught = courses.groupBy(*KEYS).agg(F.count_distinct("co_curso").alias("n_courses"))
    both = rows.unionByName(taught, allowMissingColumns=True).groupBy(*KEYS).agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n_institution_rows", "n_courses"))
    )
    verdict = (
        F.when(F.col("nu_ano_censo").isNull(), "no_year").when(F.col("n_institution_rows") == 0, "no_institution")
        .when(F.col("n_institution_rows") > 1, "ambiguous").otherwise("published")
    )
    return both.withColumn("verdict", verdict)


def contract_breaks(institutions: DataFrame, courses: DataFrame) -> dict[str, int]:
    """How often the marts break their contract: repeated keys in either, and courses without their institution."""

    def repeated(df: DataFrame, keys: list[str]) -> int:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").count()

    found = {
        "repeated institutions": repeated(institutions, KEYS),
        "repeated courses": repeated(courses, [*KEYS, "co_curso"]),
        "courses without an institution": courses.select(*KEYS).distinct().join(institutions, KEYS, "left_anti").count(),
    }
    return {what: n for what, n in found.items() if n}


def gated_release(institutions: DataFrame, courses: DataFrame, target: str) -> DataFrame:
    """Publish both marts as one release at ``target`` if they keep their grain and the blend contract.

    Rows of keys that can't be published go to ``held_back_institutions`` and ``held_back_courses`` beside the marts,
    with the verdict.  The written marts are then read back and checked.  A release that fails the check
    never becomes current and raises ``ReleaseHeldBack``.  Exact repeats of institution rows count once; ``courses``
    must hold one row per course, institution and year.  Returns the verdicts of all keys.
    """
    spark = institutions.sparkSession
    release = start_release(target)
    write_table(key_verdicts(institutions, courses), f"{release}/verdicts")
    verdicts = read_table(spark, f"{release}/verdicts")
    # A NULL year equals a NULL year here.
    key = [F.coalesce(F.col("nu_ano_censo"), F.lit("")).alias("_year")]
    judged = verdicts.select("cod_ies", *key, "verdict")
    for name, rows in (("institutions", institutions.distinct()), ("courses", courses)):
        held = rows.select("*", *key).join(judged, ["cod_ies", "_year"]).drop("_year").select(*rows.columns, "verdict")
        write_table(held.where("verdict = 'published'").drop("verdict"), f"{release}/market_{name}", ["nu_ano_censo"])
        write_table(held.where("verdict <> 'published'"), f"{release}/held_back_{name}")
    marts = [read_table(spark, f"{release}/{name}") for name in RELEASED]
    if breaks := contract_breaks(*marts):
        raise ReleaseHeldBack(f"{release} breaks its contract: {breaks}")
    complete_release(spark, release)
    return verdicts


# ------------------------------------------------------------------ reference SQL
# The model over the newest load of every census row; its tables stand in for the raw ones.
_NEWEST = f"""newest_institutions AS ({INSTITUTION_LATEST_LOAD_SQL}), {course_latest_load_cte("qt_mat")}"""

GATED_RELEASE_SQL = ("WITH " + _NEWEST + "," + MODEL_CTES.replace("FROM census_institutions", "FROM newest_institutions").replace("FROM census_courses", "FROM course_latest_load") + """,
institution_keys AS (SELECT cod_ies, nu_ano_censo, count(*) AS n FROM (SELECT DISTINCT * FROM market_institutions) GROUP BY 1, 2),
course_keys AS (SELECT cod_ies, nu_ano_censo, count(DISTINCT co_curso) AS n FROM market_courses GROUP BY 1, 2)
SELECT coalesce(i.cod_ies, c.cod_ies) AS cod_ies, coalesce(i.nu_ano_censo, c.nu_ano_censo) AS nu_ano_censo,
       coalesce(i.n, 0) AS n_institution_rows, coalesce(c.n, 0) AS n_courses,
       CASE WHEN coalesce(i.nu_ano_censo, c.nu_ano_censo) IS NULL THEN 'no_year' WHEN i.n IS NULL THEN 'no_institution'
            WHEN i.n > 1 THEN 'ambiguous' ELSE 'published' END AS verdict
FROM institution_keys i FULL JOIN course_keys c ON i.cod_ies = c.cod_ies AND i.nu_ano_censo IS NOT DISTINCT FROM c.nu_ano_censo""")
