"""Where to sell next: courses that customers don't offer yet, and customers that prospects know from competing with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.similarity import top_k_shared_weight
from ..schemas import CURRENT_YEAR
from .accounts import CUSTOMER_STATUS_HISTORY_SQL

_MARKET = ["sg_uf", "co_cine_rotulo"]


def expansion_gaps(courses: DataFrame, statuses: DataFrame, current_year: str = CURRENT_YEAR) -> DataFrame:
    """Growing courses that an active customer doesn't offer in a state where it teaches.

    A market is a course label in a state; it grows if it had students the year before and has more now.
    ``statuses`` holds ``cod_ies`` and ``status`` for the current year.  A course without students counts as offered.
    """
    before = str(int(current_year) - 1)
    rows = courses.where(F.col("nu_ano_censo").isin(before, current_year)).dropna(subset=_MARKET)
    now = F.col("nu_ano_censo") == current_year
    # One row per institution, market and year first, so a large institution costs no more than a small one.
    per = rows.groupBy("cod_ies", *_MARKET, now.alias("now")).agg(F.sum("qt_mat").alias("mat"))
    growing = (
        per.groupBy(*_MARKET)
        .agg(
            F.coalesce(F.sum(F.when(F.col("now"), F.col("mat"))), F.lit(0)).alias("enrollment"),
            F.coalesce(F.sum(F.when(~F.col("now"), F.col("mat"))), F.lit(0)).alias("prev_enrollment"),
            F.count(F.when(F.col("now"), 1)).alias("n_institutions"),
        )
        .where("prev_enrollment > 0 AND enrollment > prev_enrollment")
    )
    offered = per.where("now").join(statuses.where("status = 'ACTIVE'").select("cod_ies"), "cod_ies").select("cod_ies", *_MARKET)
    gaps = offered.select("cod_ies", "sg_uf").distinct().join(growing, "sg_uf").join(offered, ["cod_ies", *_MARKET], "left_anti")
    growth = (F.col("enrollment") - F.col("prev_enrollment")) / F.col("prev_enrollment")
    return gaps.select("cod_ies", *_MARKET, "enrollment", "prev_enrollment", growth.alias("growth"), "n_institutions")


def competing_customers(courses: DataFrame, statuses: DataFrame, current_year: str = CURRENT_YEAR, k: int = 5) -> DataFrame:
    """For each institution that was never a customer, the ``k`` active customers that contest most of its students.

    A market is a course label in a state and teaching modality.  Two institutions contest the smaller of their
    enrollments in each market that they share.  ``statuses`` is as for ``expansion_gaps``.
    """
    market = [*_MARKET, "tp_modalidade_ensino"]
    per = (
        courses.where(F.col("nu_ano_censo") == current_year).dropna(subset=market)
        .groupBy("cod_ies", F.to_json(F.array(*market)).alias("dim")).agg(F.sum("qt_mat").alias("weight")).where("weight > 0")
        .join(statuses, "cod_ies").select(F.col("cod_ies").alias("item"), "dim", "weight", "status").checkpoint()
    )
    prospects = per.where("status = 'NEVER'").drop("status")
    found = top_k_shared_weight(prospects, per.where("status = 'ACTIVE'").drop("status"), k)
    whole = prospects.groupBy("item").agg(F.sum("weight").alias("all_students"))
    return found.join(whole, "item").select(
        F.col("item").alias("cod_ies"), "rank", F.col("neighbor").alias("customer_cod_ies"), F.col("similarity").cast("long").alias("contested"),
        (F.col("similarity") / F.col("all_students")).alias("contested_share"),
    )


# ------------------------------------------------------------------ reference SQL
_STATUSES = f"statuses AS (SELECT cod_ies, status FROM ({CUSTOMER_STATUS_HISTORY_SQL}) WHERE nu_ano_censo = '{CURRENT_YEAR}')"

EXPANSION_GAPS_SQL = f"""
WITH {_STATUSES},
offers AS (SELECT * FROM census_courses WHERE sg_uf IS NOT NULL AND co_cine_rotulo IS NOT NULL),
markets AS (
  SELECT sg_uf, co_cine_rotulo, CAST(coalesce(sum(qt_mat) FILTER (nu_ano_censo = '{CURRENT_YEAR}'), 0) AS BIGINT) AS enrollment,
         CAST(coalesce(sum(qt_mat) FILTER (nu_ano_censo = '{int(CURRENT_YEAR) - 1}'), 0) AS BIGINT) AS prev_enrollment,
         count(DISTINCT cod_ies) FILTER (nu_ano_censo = '{CURRENT_YEAR}') AS n_institutions
  FROM offers GROUP BY 1, 2
)
SELECT s.cod_ies, m.sg_uf, m.co_cine_rotulo, enrollment, prev_enrollment,
       (enrollment - prev_enrollment) / CAST(prev_enrollment AS DOUBLE) AS growth, n_institutions
FROM statuses s, markets m
WHERE s.status = 'ACTIVE' AND prev_enrollment > 0 AND enrollment > prev_enrollment
  AND EXISTS (SELECT 1 FROM offers o WHERE o.cod_ies = s.cod_ies AND o.nu_ano_censo = '{CURRENT_YEAR}' AND o.sg_uf = m.sg_uf)
  AND NOT EXISTS (SELECT 1 FROM offers o WHERE o.cod_ies = s.cod_ies AND o.nu_ano_censo = '{CURRENT_YEAR}'
                  AND o.sg_uf = m.sg_uf AND o.co_cine_rotulo = m.co_cine_rotulo)"""

COMPETING_CUSTOMERS_SQL = f"""
WITH {_STATUSES},
per AS (
  SELECT cod_ies, sg_uf, co_cine_rotulo, tp_modalidade_ensino, sum(qt_mat) AS mat, any_value(status) AS status
  FROM census_courses JOIN statuses USING (cod_ies)
  WHERE nu_ano_censo = '{CURRENT_YEAR}' AND sg_uf IS NOT NULL AND co_cine_rotulo IS NOT NULL AND tp_modalidade_ensino IS NOT NULL
  GROUP BY 1, 2, 3, 4 HAVING sum(qt_mat) > 0
),
pairs AS (
  SELECT a.cod_ies, b.cod_ies AS customer_cod_ies, CAST(sum(least(a.mat, b.mat)) AS BIGINT) AS contested
  FROM per a JOIN per b USING (sg_uf, co_cine_rotulo, tp_modalidade_ensino)
  WHERE a.status = 'NEVER' AND b.status = 'ACTIVE' GROUP BY 1, 2
)
SELECT cod_ies, row_number() OVER (PARTITION BY cod_ies ORDER BY contested DESC, customer_cod_ies) AS rank, customer_cod_ies, contested,
       contested / (SELECT CAST(sum(mat) AS DOUBLE) FROM per WHERE per.cod_ies = pairs.cod_ies) AS contested_share
FROM pairs QUALIFY rank <= 5"""
