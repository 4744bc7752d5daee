"""Predictive worksheets: enrollment forecast, customer propensity and renewal churn.

Features are built with DataFrame aggregates per current institution; models are
Spark ML pipelines trained on the cluster (no data is collected to the driver),
and scoring is a distributed transform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ratio, status_from_rank, status_rank, year_number
from ..operators.relational import global_row_number
from ..schemas import CURRENT_YEAR
from ..session import shared_dir

# Year origin for the trend fit, to keep the normal equations well conditioned.
YEAR_ORIGIN = 2000


def enrollment_forecast(latest_courses: DataFrame) -> DataFrame:
    """Next-year enrollment per institution and general area from a least-squares trend.

    Per (institution, area) the yearly enrollment (newest load of each course-year,
    NULL counted as 0) is fitted with ``y = a + b * year`` from five running sums,
    so each series is one aggregate row however long its history.  A series seen
    in one year only forecasts its last value; forecasts are floored at 0.
    """
    yearly = (
        latest_courses.where(F.col("nu_ano_censo").isNotNull())
        .groupBy("cod_ies", "co_cine_area_geral", "nu_ano_censo")
        .agg(F.sum(F.coalesce(F.col("qt_mat"), F.lit(0))).cast("double").alias("y"))
        .withColumn("x", (year_number("nu_ano_censo") - YEAR_ORIGIN).cast("double"))
    )
    s = yearly.groupBy("cod_ies", "co_cine_area_geral").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_x"),
        F.max_by("y", "x").alias("last_enrollment"),
    )
    den = F.col("n_years") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n_years") >= 2) & (den != 0), (F.col("n_years") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    s = s.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n_years"))
    next_x = F.col("last_x") + 1
    forecast = F.when(F.col("n_years") >= 2, F.col("intercept") + F.col("slope") * next_x).otherwise(F.col("last_enrollment"))
    return s.select(
        "cod_ies",
        "co_cine_area_geral",
        "n_years",
        (F.col("last_x") + YEAR_ORIGIN).cast("int").cast("string").alias("last_year"),
        F.col("last_enrollment").cast("bigint").alias("last_enrollment"),
        "slope",
        (next_x + YEAR_ORIGIN).cast("int").cast("string").alias("forecast_year"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


FEATURES = [
    "log_enrollment",
    "growth",
    "ead_share",
    "ead_change",
    "financed_share",
    "financed_change",
    "log_courses",
    "n_states",
    "igc",
    "has_igc",
    "igc_change",
    "log_faculty",
]


def institution_features(
    institutions: DataFrame, courses: DataFrame, quality: DataFrame, year: str = CURRENT_YEAR
) -> DataFrame:
    """One row per current institution: its customer status and numeric features.

    Missing values become 0 (with ``has_igc`` flagging a missing index), so every
    institution can be scored.
    """
    prev = str(int(year) - 1)
    before = str(int(year) - 2)
    cur = (
        institutions.where(F.col("nu_ano_censo") == year)
        .groupBy("cod_ies")
        .agg(F.max(status_rank("vendor_customer_status")).alias("_rank"), F.max("qt_doc_exe").alias("_faculty"))
        .withColumn("vendor_customer_status", status_from_rank("_rank"))
    )
    c = courses.where(F.col("nu_ano_censo").isin(year, prev))
    now = F.col("nu_ano_censo") == year
    per = c.groupBy("cod_ies").agg(
        F.sum(F.when(now, F.col("qt_mat"))).alias("_mat"),
        F.sum(F.when(~now, F.col("qt_mat"))).alias("_mat_prev"),
        F.sum(F.when(now, F.col("qt_mat_ead"))).alias("_ead"),
        F.sum(F.when(now, F.col("qt_mat_financ"))).alias("_fin"),
        F.sum(F.when(~now, F.col("qt_mat_ead"))).alias("_ead_prev"),
        F.sum(F.when(~now, F.col("qt_mat_financ"))).alias("_fin_prev"),
        F.count_distinct(F.when(now, F.col("co_curso"))).alias("_courses"),
        F.count_distinct(F.when(now, F.col("sg_uf"))).alias("n_states"),
    )
    q = quality.where(F.col("ano_igc").isin(prev, before)).groupBy("cod_ies").agg(
        F.max(F.when(F.col("ano_igc") == prev, F.col("igc_continuo"))).alias("_igc"),
        F.max(F.when(F.col("ano_igc") == before, F.col("igc_continuo"))).alias("_igc_before"),
    )
    f = cur.join(per, "cod_ies", "left").join(q, "cod_ies", "left")
    return f.select(
        "cod_ies",
        "vendor_customer_status",
        F.log1p(F.coalesce(F.col("_mat"), F.lit(0)).cast("double")).alias("log_enrollment"),
        F.when(
            F.col("_mat").isNotNull() & F.col("_mat_prev").isNotNull(), F.log1p(F.col("_mat").cast("double")) - F.log1p(F.col("_mat_prev").cast("double"))
        ).otherwise(0.0).alias("growth"),
        F.coalesce(ratio("_ead", "_mat"), F.lit(0.0)).alias("ead_share"),
        F.coalesce(ratio("_ead", "_mat") - ratio("_ead_prev", "_mat_prev"), F.lit(0.0)).alias("ead_change"),
        F.coalesce(ratio("_fin", "_mat"), F.lit(0.0)).alias("financed_share"),
        F.coalesce(ratio("_fin", "_mat") - ratio("_fin_prev", "_mat_prev"), F.lit(0.0)).alias("financed_change"),
        F.log1p(F.coalesce(F.col("_courses"), F.lit(0)).cast("double")).alias("log_courses"),
        F.coalesce(F.col("n_states"), F.lit(0)).cast("double").alias("n_states"),
        F.coalesce(F.col("_igc"), F.lit(0.0)).alias("igc"),
        F.col("_igc").isNotNull().cast("double").alias("has_igc"),
        F.coalesce(F.col("_igc") - F.col("_igc_before"), F.lit(0.0)).alias("igc_change"),
        F.log1p(F.coalesce(F.col("_faculty"), F.lit(0)).cast("double")).alias("log_faculty"),
    )


def fit_classifier(train: DataFrame, label: str, features: Sequence[str] = FEATURES, reg: float = 0.01) -> PipelineModel:
    """Standardized logistic regression of ``label`` (0/1) on ``features``, trained on the cluster."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg, maxIter=100, probabilityCol="_prob",
                               rawPredictionCol="_rawPrediction", predictionCol="_prediction"),
        ]
    )
    return pipeline.fit(train)


def predict_probability(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    """Add the positive-class probability of ``model`` as column ``out``.

    The learned weights enter the plan as plain numbers.  The fitted classifier itself holds its training summary
    and with it the session, which can't be sent to executors once any query of the session has been observed.
    """
    *prepare, classifier = model.stages
    weights = F.array(*[F.lit(float(w)) for w in classifier.coefficients])
    terms = F.zip_with(vector_to_array("_features"), weights, lambda value, weight: value * weight)
    margin = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) + F.lit(float(classifier.intercept))
    return PipelineModel(prepare).transform(df).withColumn(out, 1 - 1 / (1 + F.exp(margin))).drop("_raw", "_features")


def _ranked(df: DataFrame, score: str) -> DataFrame:
    """Rank 1..n by score (highest first), ties to the smaller ``cod_ies``."""
    return global_row_number(df, [F.col(score).desc(), F.col("cod_ies").asc()])


def _two_classes(df: DataFrame, label: str) -> bool:
    return df.select(label).distinct().limit(2).count() == 2


def _scored_unseen(features: DataFrame, positive: str, targets: str, score: str) -> DataFrame:
    """Rank the institutions of status ``targets`` by how much they resemble those of status ``positive``.

    Institutions are halved by a hash of their id and each half is scored by the
    model of the other, so no model scores a row it learned from.  Where a half
    holds one of the two statuses only there is nothing to learn: score and rank
    are then NULL.
    """
    shared_dir(features.sparkSession)
    rows = (
        features.where(F.col("vendor_customer_status").isin(positive, targets))
        .withColumn("label", (F.col("vendor_customer_status") == positive).cast("double"))
        .withColumn("_half", F.pmod(F.xxhash64("cod_ies"), F.lit(2)))
        .checkpoint()
    )
    halves = [rows.where(F.col("_half") == h) for h in (0, 1)]
    if not all(_two_classes(h, "label") for h in halves):
        unknown = rows.where(F.col("label") == 0)
        return unknown.select("cod_ies", F.lit(None).cast("double").alias(score), F.lit(None).cast("bigint").alias("rank"))
    scored = [
        predict_probability(fit_classifier(learn, "label"), judge.where(F.col("label") == 0), score).select("cod_ies", score)
        for learn, judge in (halves, reversed(halves))
    ]
    return _ranked(scored[0].unionByName(scored[1]), score)


def customer_propensity(institutions: DataFrame, courses: DataFrame, quality: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Score never-customer institutions by their resemblance to active customers.

    A classifier learns active customers against never-customers from the current
    year's features; each never-customer's probability of looking like a customer
    is its propensity, and the list is ranked by it.
    """
    return _scored_unseen(institution_features(institutions, courses, quality, year), "ACTIVE", "NEVER", "propensity")


def renewal_churn_model(institutions: DataFrame, courses: DataFrame, quality: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Probability that each active customer lapses, learned from current lapsed customers.

    A classifier learns lapsed (INACTIVE) against active customers from
    enrollment, growth, quality and the trends of modality and financing; active
    customers are scored and ranked by the probability.
    """
    return _scored_unseen(institution_features(institutions, courses, quality, year), "INACTIVE", "ACTIVE", "churn_probability")


def _forecast_sql() -> str:
    from .staging import course_latest_load_cte

    return (
        "WITH "
        + course_latest_load_cte("co_cine_area_geral", "qt_mat")
        + f""",
yearly AS (
  SELECT cod_ies, co_cine_area_geral, CAST(nu_ano_censo AS INT) - {YEAR_ORIGIN} AS x,
         CAST(sum(coalesce(qt_mat, 0)) AS DOUBLE) AS y
  FROM course_latest_load WHERE nu_ano_censo IS NOT NULL GROUP BY 1, 2, 3
)
SELECT cod_ies, co_cine_area_geral, CAST(count(*) AS BIGINT) AS n_years,
       CAST(max(x) + {YEAR_ORIGIN} AS VARCHAR) AS last_year, CAST(arg_max(y, x) AS BIGINT) AS last_enrollment,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) ELSE 0.0 END AS slope,
       CAST(max(x) + {YEAR_ORIGIN + 1} AS VARCHAR) AS forecast_year,
       greatest(CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)
                     ELSE arg_max(y, x) END, 0.0) AS forecast
FROM yearly GROUP BY 1, 2"""
    )


# Least-squares trend forecast per institution and area (DuckDB).
ENROLLMENT_FORECAST_SQL = _forecast_sql()
