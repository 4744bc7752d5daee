"""Accounts over time: customer status by year, renewals falling due, lapse risk, peers and lineages.

Contracts reach an institution through any tax id its registry snapshots ever
carried.  A contract is reduced to the year-ends it covers, so an institution
holds at most one entry per pair of years however many contracts it signed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import growth, nonblank_tax_id, ratio, year_number
from ..operators.graph import connected_components
from ..operators.relational import previous_year_values
from .history import quality_trend
from .staging import course_latest_load_cte

# Last covered year-end of a contract without an end date.
OPEN_ENDED = 9999


def valid_terms(terms: DataFrame) -> DataFrame:
    """Contract terms that count, with ``holding_id``: a tax id with digits, a start, and no end before it."""
    dated = F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    return terms.withColumn("holding_id", nonblank_tax_id("company_tax_id")).where(F.col("holding_id").isNotNull() & dated)


def holding_institutions(registry: DataFrame) -> DataFrame:
    """Distinct (holding_id, cod_ies) over all registry snapshots."""
    return registry.select(nonblank_tax_id("company_tax_id").alias("holding_id"), "cod_ies").dropna().distinct()


def covered_years(terms: DataFrame, registry: DataFrame) -> DataFrame:
    """Per institution, ``cover``: the distinct (first, last) year-ends its contracts span.

    A contract that ends before its first 31 December has ``last`` before ``first``.
    """
    last = F.coalesce(F.year(F.date_add("end_date", 1)) - 1, F.lit(OPEN_ENDED))
    spans = valid_terms(terms).select("holding_id", F.year("start_date").alias("first"), last.alias("last")).distinct()
    return (
        spans.join(holding_institutions(registry), "holding_id")
        .groupBy("cod_ies")
        .agg(F.collect_set(F.struct("first", "last")).alias("cover"))
    )


def status_at_year_end(year: Column) -> Column:
    """Customer status on 31 December of ``year``, from the ``cover`` column."""
    in_force = F.exists("cover", lambda c: (c["first"] <= year) & (year <= c["last"]))
    ended = F.exists("cover", lambda c: c["last"] < year)
    return F.when(in_force, "ACTIVE").when(ended, "INACTIVE").otherwise("NEVER")


def _census_years(census: DataFrame) -> DataFrame:
    return census.select("cod_ies", "nu_ano_censo").where(F.col("nu_ano_censo").isNotNull()).distinct()


def customer_status_history(census: DataFrame, registry: DataFrame, terms: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Customer status of every institution at the end of each census year, and whether it was won or lost.

    ``enrollment`` holds ``qt_mat`` per institution and year.  The previous status
    is that of the calendar year before, even where the census skips it.
    """
    year = year_number("nu_ano_censo")
    rows = (
        _census_years(census)
        .join(covered_years(terms, registry), "cod_ies", "left")
        .withColumn("status", status_at_year_end(year))
        .withColumn("previous_status", status_at_year_end(year - 1))
    )
    now, before = F.col("status") == "ACTIVE", F.col("previous_status") == "ACTIVE"
    change = F.when(now & ~before, "won").when(before & ~now, "lost").otherwise("none")
    return rows.join(enrollment, ["cod_ies", "nu_ano_censo"], "left").select(
        "cod_ies", "nu_ano_censo", "status", "previous_status", change.alias("change"), F.col("qt_mat").alias("enrollment")
    )


def statuses_in(census: DataFrame, registry: DataFrame, terms: DataFrame, year: str) -> DataFrame:
    """(cod_ies, status) of every institution of one census year, on its last day."""
    ids = _census_years(census.where(F.col("nu_ano_censo") == year)).select("cod_ies")
    return ids.join(covered_years(terms, registry), "cod_ies", "left").select("cod_ies", status_at_year_end(F.lit(int(year))).alias("status"))


def renewal_calendar(
    terms: DataFrame,
    registry: DataFrame,
    enrollment: DataFrame,
    as_of: dt.date = dt.date(2024, 12, 31),
    horizon: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Product lines in force on ``as_of`` whose cover ends by ``horizon``, with the enrollment at stake.

    A line with any contract beyond the horizon is already renewed and drops out.
    Enrollment is that of the census year of ``as_of``.
    """
    end = F.coalesce("end_date", F.lit(dt.date(OPEN_ENDED, 12, 31)))
    due = (
        valid_terms(terms)
        .groupBy("holding_id", F.lower(F.trim("product_line")).alias("product_line"))
        .agg(
            F.max(end).alias("covered_until"),
            F.bool_or((F.col("start_date") <= F.lit(as_of)) & (end >= F.lit(as_of))).alias("_in_force"),
        )
        .where(F.col("_in_force") & (F.col("covered_until") <= F.lit(horizon)))
    )
    students = enrollment.where(F.col("nu_ano_censo") == str(as_of.year)).select("cod_ies", "qt_mat")
    holdings = (
        holding_institutions(registry)
        .join(students, "cod_ies", "left")
        .groupBy("holding_id")
        .agg(F.count("cod_ies").alias("n_institutions"), F.sum("qt_mat").alias("enrollment"))
    )
    return due.join(holdings, "holding_id", "left").select(
        "holding_id", "product_line", "covered_until", F.coalesce("n_institutions", F.lit(0)).alias("n_institutions"), "enrollment"
    )


PEER_KEYS = ("nu_ano_censo", "sg_uf", "cat_administrativa")
PEER_MEASURES = ("enrollment", "growth", "completion_rate", "dropout_rate", "igc_continuo")


def peer_benchmark_history(latest_census: DataFrame, latest_courses: DataFrame, quality: DataFrame) -> DataFrame:
    """Each institution and census year beside the medians of its state and category peers.

    Medians are exact and ignore NULLs.  They are aggregated from counts per
    distinct value before the shuffle, and peers with a NULL state or category
    form groups of their own.
    """
    per = latest_courses.groupBy("cod_ies", "nu_ano_censo").agg(
        F.sum("qt_mat").alias("enrollment"), F.sum("qt_conc").alias("_conc"), F.sum("qt_sit_desvinculado").alias("_left")
    )
    per = previous_year_values(per, ["cod_ies"], {"_prev": "enrollment"}).select(
        "cod_ies",
        "nu_ano_censo",
        "enrollment",
        growth("enrollment", "_prev").alias("growth"),
        ratio("_conc", "enrollment").alias("completion_rate"),
        ratio("_left", "enrollment").alias("dropout_rate"),
    )
    igc = quality_trend(quality).select("cod_ies", F.col("ano_igc").alias("nu_ano_censo"), "igc_continuo")
    rows = (
        latest_census.where(F.col("nu_ano_censo").isNotNull())
        .select("cod_ies", *PEER_KEYS)
        .join(per, ["cod_ies", "nu_ano_censo"], "left")
        .join(igc, ["cod_ies", "nu_ano_censo"], "left")
    )
    peers = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in PEER_KEYS]).agg(
        F.count(F.lit(1)).alias("n_peers"), *[F.median(m).alias(f"peer_{m}") for m in PEER_MEASURES]
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PEER_KEYS]
    return rows.join(peers, same, "left").select(
        "cod_ies", *PEER_KEYS, "n_peers", *PEER_MEASURES, *[f"peer_{m}" for m in PEER_MEASURES]
    )


def institution_lineage_history(successions: DataFrame, census: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Enrollment and cohort of institutions followed through mergers and changes of code.

    Institutions linked by successions, directly or through others, are one
    lineage, named by its smallest id.
    """
    links = successions.select("cod_ies", "successor_cod_ies").dropna().distinct()
    edges = links.select(F.col("cod_ies").alias("node"), F.col("cod_ies").alias("key")).unionByName(
        links.select(F.col("successor_cod_ies").alias("node"), F.col("cod_ies").alias("key"))
    )
    lineages = connected_components(edges.select("node"), edges).withColumnRenamed("node", "cod_ies")

    def by_lineage(df: DataFrame) -> DataFrame:
        return df.join(lineages, "cod_ies", "left").withColumn("lineage_id", F.coalesce("component", "cod_ies"))

    members = by_lineage(_census_years(census)).groupBy("lineage_id", "nu_ano_censo").agg(F.count("cod_ies").alias("n_institutions"))
    students = by_lineage(enrollment).groupBy("lineage_id", "nu_ano_censo").agg(F.sum("qt_mat").alias("enrollment"))
    rows = members.join(students, ["lineage_id", "nu_ano_censo"], "left")
    rows = previous_year_values(rows, ["lineage_id"], {"prev_enrollment": "enrollment"})
    return rows.select(
        "lineage_id",
        "nu_ano_censo",
        "n_institutions",
        F.min("nu_ano_censo").over(Window.partitionBy("lineage_id")).alias("cohort_year"),
        "enrollment",
        "prev_enrollment",
        growth("enrollment", "prev_enrollment").alias("growth"),
    )


def churn_backtest(
    census: DataFrame,
    registry: DataFrame,
    terms: DataFrame,
    quality: DataFrame,
    enrollment: DataFrame,
    before: str = "2024",
    smoothing: float = 1.0,
) -> DataFrame:
    """Active customers of past years: whether they lapsed within a year, and the chance foreseen at the time.

    The model is naive Bayes over a few coarse traits.  Its counts for a year sum
    the earlier years only, whose outcomes were known by then, so one pass scores
    every year and later data can't reach a score.  The end of a contract still in
    force is never a trait.  ``score`` is NULL while the earlier rows are absent or
    all ended alike.
    """
    year = year_number("nu_ano_censo")
    rows = (
        _census_years(census)
        .where(F.col("nu_ano_censo") < before)
        .join(covered_years(terms, registry), "cod_ies")
        .where(status_at_year_end(year) == "ACTIVE")
        .withColumn("lapsed", status_at_year_end(year + 1) != "ACTIVE")
    )
    students = previous_year_values(enrollment.select("cod_ies", "nu_ano_censo", "qt_mat"), ["cod_ies"], {"_prev": "qt_mat"})
    igc = quality_trend(quality).select("cod_ies", F.col("ano_igc").alias("nu_ano_censo"), "igc_faixa")
    rows = rows.join(students, ["cod_ies", "nu_ano_censo"], "left").join(igc, ["cod_ies", "nu_ano_censo"], "left")

    in_force = F.filter("cover", lambda c: (c["first"] <= year) & (year <= c["last"]))
    signed = F.transform(in_force, lambda c: c["first"])
    traits = {
        "since_newest_contract": year - F.array_max(signed),
        "since_oldest_contract": year - F.array_min(signed),
        "contract_years": F.size(F.array_distinct(signed)),
        "ended_before": F.exists("cover", lambda c: c["last"] < year).cast("int"),
        "size": F.floor(F.log10(F.col("qt_mat") + 1)),
        "growing": F.signum(F.round(growth("qt_mat", "_prev"), 1)),
        "quality_band": F.col("igc_faixa"),
    }
    named = [F.struct(F.lit(t).alias("trait"), F.coalesce(v.cast("int"), F.lit(-9)).alias("value")) for t, v in traits.items()]
    rows = rows.select("cod_ies", "nu_ano_censo", "lapsed", F.array(*named).alias("traits"))

    # Rows per year and trait value, summed over the years before.  The tables below hold
    # a few entries a year, however many institutions there are.
    long = rows.select("cod_ies", "nu_ano_censo", "lapsed", F.inline("traits"))
    earlier = Window.orderBy(year).rangeBetween(Window.unboundedPreceding, -1)

    def known(df: DataFrame, keys: list[str], lost: str, stayed: str) -> DataFrame:
        counts = df.groupBy(*keys, "nu_ano_censo").agg(F.count_if("lapsed").alias("_l"), F.count_if(~F.col("lapsed")).alias("_s"))
        w = earlier if not keys else Window.partitionBy(*keys).orderBy(year).rangeBetween(Window.unboundedPreceding, -1)
        return counts.select(
            *keys, "nu_ano_censo", F.coalesce(F.sum("_l").over(w), F.lit(0)).alias(lost), F.coalesce(F.sum("_s").over(w), F.lit(0)).alias(stayed)
        )

    totals = known(rows, [], "all_lost", "all_stayed")
    values = known(long, ["trait", "value"], "lost", "stayed")
    share = (F.col("lost") + smoothing) / (F.col("all_lost") + 2 * smoothing)
    share_stayed = (F.col("stayed") + smoothing) / (F.col("all_stayed") + 2 * smoothing)
    weights = values.join(totals, "nu_ano_censo").select("trait", "value", "nu_ano_censo", F.log(share / share_stayed).alias("weight"))
    evidence = (
        long.join(weights, ["trait", "value", "nu_ano_censo"])
        .groupBy("cod_ies", "nu_ano_censo", "lapsed")
        .agg(F.sum("weight").alias("evidence"))
    )
    odds = F.try_divide(F.col("all_lost"), F.col("all_stayed"))
    score = F.when((F.col("all_lost") > 0) & (F.col("all_stayed") > 0), 1 / (1 + F.exp(-F.log(odds) - F.col("evidence"))))
    return evidence.join(totals, "nu_ano_censo").select("cod_ies", "nu_ano_censo", "lapsed", score.alias("score"))


# ------------------------------------------------------------------ reference SQL
_ENROLLMENT = course_latest_load_cte("qt_ing", "qt_mat", "qt_mat_ead", "qt_conc") + """,
enrollment AS (
  SELECT cod_ies, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS qt_mat
  FROM course_latest_load WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2
)"""

_TERMS = """
terms AS (
  SELECT regexp_replace(company_tax_id, '[^0-9]', '', 'g') AS holding_id, lower(trim(product_line)) AS product_line,
         start_date, coalesce(end_date, DATE '9999-12-31') AS end_date
  FROM contract_terms WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
),
holdings AS (
  SELECT DISTINCT regexp_replace(company_tax_id, '[^0-9]', '', 'g') AS holding_id, cod_ies
  FROM registry_snapshots WHERE regexp_matches(company_tax_id, '[0-9]')
)"""


def _status_sql(day: str) -> str:
    return f"""CASE WHEN count(*) FILTER (t.start_date <= {day} AND t.end_date >= {day}) > 0 THEN 'ACTIVE'
            WHEN count(*) FILTER (t.end_date < {day}) > 0 THEN 'INACTIVE' ELSE 'NEVER' END"""


CUSTOMER_STATUS_HISTORY_SQL = f"""
WITH {_ENROLLMENT}, {_TERMS},
census AS (SELECT DISTINCT cod_ies, nu_ano_censo FROM census_institutions WHERE nu_ano_censo IS NOT NULL),
judged AS (
  SELECT c.cod_ies, c.nu_ano_censo, {_status_sql("make_date(CAST(c.nu_ano_censo AS INT), 12, 31)")} AS status,
         {_status_sql("make_date(CAST(c.nu_ano_censo AS INT) - 1, 12, 31)")} AS previous_status
  FROM census c LEFT JOIN holdings h USING (cod_ies) LEFT JOIN terms t USING (holding_id) GROUP BY 1, 2
)
SELECT cod_ies, nu_ano_censo, status, previous_status,
       CASE WHEN (status = 'ACTIVE') = (previous_status = 'ACTIVE') THEN 'none' WHEN status = 'ACTIVE' THEN 'won' ELSE 'lost' END AS change,
       qt_mat AS enrollment
FROM judged LEFT JOIN enrollment USING (cod_ies, nu_ano_censo)"""

RENEWAL_CALENDAR_SQL = f"""
WITH {_ENROLLMENT}, {_TERMS},
lines AS (
  SELECT holding_id, product_line, max(end_date) AS covered_until
  FROM terms WHERE holding_id <> '' GROUP BY 1, 2
  HAVING bool_or(start_date <= DATE '2024-12-31' AND end_date >= DATE '2024-12-31') AND max(end_date) <= DATE '2025-12-31'
)
SELECT l.holding_id, l.product_line, l.covered_until, count(h.cod_ies) AS n_institutions, CAST(sum(e.qt_mat) AS BIGINT) AS enrollment
FROM lines l LEFT JOIN holdings h USING (holding_id)
LEFT JOIN enrollment e ON e.cod_ies = h.cod_ies AND e.nu_ano_censo = '2024'
GROUP BY 1, 2, 3"""

PEER_BENCHMARK_HISTORY_SQL = f"""
WITH {course_latest_load_cte("qt_mat", "qt_conc", "qt_sit_desvinculado")},
per AS (
  SELECT cod_ies, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS enrollment, sum(qt_conc) AS conc, sum(qt_sit_desvinculado) AS gone
  FROM course_latest_load GROUP BY 1, 2
),
igc AS (SELECT cod_ies, ano_igc, max(igc_continuo) AS igc_continuo FROM quality_index GROUP BY 1, 2),
census AS (
  SELECT cod_ies, nu_ano_censo, sg_uf, cat_administrativa FROM census_institutions WHERE nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cod_ies, nu_ano_censo ORDER BY inserted_at DESC) = 1
),
judged AS (
  SELECT c.*, p.enrollment, (p.enrollment - b.enrollment) / NULLIF(CAST(b.enrollment AS DOUBLE), 0) AS growth,
         p.conc / NULLIF(CAST(p.enrollment AS DOUBLE), 0) AS completion_rate, p.gone / NULLIF(CAST(p.enrollment AS DOUBLE), 0) AS dropout_rate,
         q.igc_continuo
  FROM census c LEFT JOIN per p USING (cod_ies, nu_ano_censo)
  LEFT JOIN per b ON b.cod_ies = c.cod_ies AND CAST(b.nu_ano_censo AS INT) = CAST(c.nu_ano_censo AS INT) - 1
  LEFT JOIN igc q ON q.cod_ies = c.cod_ies AND q.ano_igc = c.nu_ano_censo
)
SELECT cod_ies, nu_ano_censo, sg_uf, cat_administrativa, count(*) OVER peers AS n_peers,
       enrollment, growth, completion_rate, dropout_rate, igc_continuo,
       {", ".join(f"CAST(median({m}) OVER peers AS DOUBLE) AS peer_{m}" for m in PEER_MEASURES)}
FROM judged WINDOW peers AS (PARTITION BY nu_ano_censo, sg_uf, cat_administrativa)"""

INSTITUTION_LINEAGE_HISTORY_SQL = f"""
WITH RECURSIVE {_ENROLLMENT},
links AS (
  SELECT cod_ies AS a, successor_cod_ies AS b FROM institution_successions WHERE successor_cod_ies IS NOT NULL
  UNION SELECT successor_cod_ies, cod_ies FROM institution_successions WHERE successor_cod_ies IS NOT NULL
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
lineages AS (SELECT a AS cod_ies, least(a, min(b)) AS lineage_id FROM reached GROUP BY a),
members AS (
  SELECT coalesce(lineage_id, cod_ies) AS lineage_id, nu_ano_censo, count(DISTINCT cod_ies) AS n_institutions
  FROM census_institutions LEFT JOIN lineages USING (cod_ies) WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2
),
students AS (
  SELECT coalesce(lineage_id, cod_ies) AS lineage_id, nu_ano_censo, CAST(sum(qt_mat) AS BIGINT) AS enrollment
  FROM enrollment LEFT JOIN lineages USING (cod_ies) GROUP BY 1, 2
),
joined AS (SELECT * FROM members LEFT JOIN students USING (lineage_id, nu_ano_censo))
SELECT j.lineage_id, j.nu_ano_censo, j.n_institutions, min(j.nu_ano_censo) OVER (PARTITION BY j.lineage_id) AS cohort_year,
       j.enrollment, p.enrollment AS prev_enrollment,
       (j.enrollment - p.enrollment) / NULLIF(CAST(p.enrollment AS DOUBLE), 0) AS growth
FROM joined j LEFT JOIN joined p ON p.lineage_id = j.lineage_id AND CAST(p.nu_ano_censo AS INT) = CAST(j.nu_ano_censo AS INT) - 1"""
