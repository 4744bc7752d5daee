"""Quality-index analyses: band distribution and the index across customer statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CURRENT_YEAR
from .marts import with_model

LATEST_INDEX_YEAR = str(int(CURRENT_YEAR) - 1)


def quality_band_distribution(quality: DataFrame) -> DataFrame:
    """Institutions per published band and index year, with the range of the continuous index."""
    return quality.groupBy("ano_igc", "igc_faixa").agg(
        F.count_distinct("cod_ies").alias("n_institutions"),
        F.min("igc_continuo").alias("min_igc"),
        F.max("igc_continuo").alias("max_igc"),
    )


def quality_by_customer_status(
    institutions: DataFrame,
    quality: DataFrame,
    year: str = CURRENT_YEAR,
    index_year: str = LATEST_INDEX_YEAR,
) -> DataFrame:
    """Latest published index of current institutions, compared across customer statuses.

    The current census year has no index edition, so the score is the largest
    index of ``index_year`` (one per institution).
    """
    inst = institutions.where(F.col("nu_ano_censo") == year).select("cod_ies", "vendor_customer_status").distinct()
    score = quality.where(F.col("ano_igc") == index_year).groupBy("cod_ies").agg(F.max("igc_continuo").alias("_score"))
    return (
        inst.join(score, "cod_ies", "left")
        .groupBy("vendor_customer_status")
        .agg(
            F.count_distinct("cod_ies").alias("n_institutions"),
            F.count_distinct(F.when(F.col("_score").isNotNull(), F.col("cod_ies"))).alias("n_scored"),
            F.avg("_score").alias("mean_igc"),
        )
    )


# ------------------------------------------------------------------ reference SQL
QUALITY_BAND_DISTRIBUTION_SQL = """
SELECT ano_igc, igc_faixa, CAST(count(DISTINCT cod_ies) AS BIGINT) AS n_institutions,
       min(igc_continuo) AS min_igc, max(igc_continuo) AS max_igc
FROM quality_index GROUP BY 1, 2
"""

QUALITY_BY_CUSTOMER_STATUS_SQL = with_model(
    f"""SELECT i.vendor_customer_status, CAST(count(DISTINCT i.cod_ies) AS BIGINT) AS n_institutions,
       CAST(count(DISTINCT CASE WHEN s.score IS NOT NULL THEN i.cod_ies END) AS BIGINT) AS n_scored,
       avg(s.score) AS mean_igc
FROM (SELECT DISTINCT cod_ies, vendor_customer_status FROM market_institutions WHERE nu_ano_censo = '{CURRENT_YEAR}') i
LEFT JOIN (SELECT cod_ies, max(igc_continuo) AS score FROM quality_index
           WHERE ano_igc = '{LATEST_INDEX_YEAR}' GROUP BY 1) s ON s.cod_ies = i.cod_ies
GROUP BY 1"""
)
