"""Learning the thresholds of the group clusters from past years, and testing them on the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .overlay import GROUP_CLUSTER_ASSIGNMENT_CTE
from .staging import STAGE_INSTITUTIONS_CTE


def cluster_rule_search(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    """For every census year the rule that fitted the earlier years best, and how it does in that year.

    A rule calls groups with ``enrollment >= min_enrollment`` large, others with ``n_states >= min_states`` wide, and the
    rest small.  Each class takes its most frequent stored label.  ``assigned`` holds enrollment and n_states per group and
    year.  The earlier years are reduced to a histogram by label and both measures.  In order of enrollment a
    label's count in a class only rises, so the highest running count so far is that of the most frequent label:
    one row per histogram entry and number of states is enough to compare all pairs of thresholds.
    """
    labels = clusters.where("cluster_grupo IS NOT NULL AND group_code IS NOT NULL").select("group_code", F.col("cluster_grupo").alias("label")).distinct()
    cases = assigned.join(labels, "group_code").select("nu_ano_censo", "enrollment", "n_states", "label").checkpoint()
    years = sorted(r.nu_ano_censo for r in cases.select("nu_ano_censo").distinct().collect())  # calendar years
    later = F.filter(F.array(*map(F.lit, years)) if years else F.array().cast("array<string>"), lambda y: y > F.col("nu_ano_censo"))
    best_label = F.struct(F.col("minus"), F.col("label"))  # the least is the most frequent label; the first one where counts tie
    of_year = Window.partitionBy("year")
    downward = of_year.orderBy(F.desc("enrollment"))
    histogram = (
        cases.groupBy("nu_ano_censo", "enrollment", "n_states", "label").agg(F.count(F.lit(1)).alias("n"))
        .select(F.explode(later).alias("year"), "enrollment", "n_states", "label", "n")
        .repartition("year")
        .groupBy("year", "enrollment", "n_states", "label").agg(F.sum("n").alias("n"))
        .withColumn("minus", -F.sum("n").over(Window.partitionBy("year", "label").orderBy(F.desc("enrollment"))))
        .withColumns({"large": F.min(best_label).over(downward), "all_states": F.collect_set("n_states").over(of_year)})
    )
    # The groups below each enrollment, split by every number of states.  These rows are short but sorted twice, so the
    # parts stay as many as the session's shuffles have and aren't merged by their few bytes.
    n_parts = int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    upward = Window.partitionBy("year", "min_states", "is_wide", "label").orderBy("enrollment")
    below = Window.partitionBy("year", "min_states").orderBy("enrollment").rangeBetween(Window.unboundedPreceding, -1)
    rules = (
        histogram.select("year", "enrollment", "n_states", "label", "n", "large", F.explode("all_states").alias("min_states"))
        .repartition(n_parts, "year", "min_states")
        .withColumn("is_wide", F.col("n_states") >= F.col("min_states"))
        .withColumn("minus", -F.sum("n").over(upward))
        .withColumns({"wide": F.min(F.when(F.col("is_wide"), best_label)).over(below), "small": F.min(F.when(~F.col("is_wide"), best_label)).over(below)})
    )
    classes = ("large", "wide", "small")
    wrong = sum((F.coalesce(F.col(c)["minus"], F.lit(0)) for c in classes), F.lit(0))
    best = rules.groupBy(F.col("year").alias("nu_ano_censo")).agg(
        F.min(F.struct(wrong.alias("wrong"), F.col("enrollment").alias("min_enrollment"), "min_states", *(F.col(c)["label"].alias(f"{c}_label") for c in classes))).alias("rule")
    ).select("nu_ano_censo", "rule.*").drop("wrong")
    given = F.when(F.col("enrollment") >= F.col("min_enrollment"), F.col("large_label")).when(F.col("n_states") >= F.col("min_states"), F.col("wide_label")).otherwise(F.col("small_label"))
    return (
        cases.join(best, "nu_ano_censo").groupBy(*best.columns)
        .agg(F.count(F.lit(1)).alias("n_cases"), F.count_if(given.eqNullSafe(F.col("label"))).alias("n_right"))
        .withColumn("agreement", F.col("n_right") / F.col("n_cases"))
    )


CLUSTER_RULE_SEARCH_SQL = (
    "WITH " + STAGE_INSTITUTIONS_CTE + "," + GROUP_CLUSTER_ASSIGNMENT_CTE + """,
cases AS (
  SELECT a.nu_ano_censo AS y, a.enrollment AS e, a.n_states AS s, c.label
  FROM group_cluster_assignment a JOIN (SELECT DISTINCT group_code, cluster_grupo AS label FROM group_clusters WHERE cluster_grupo IS NOT NULL) c USING (group_code)
),
past AS (SELECT t.y AS target, c.e, c.s, c.label FROM (SELECT DISTINCT y FROM cases) t JOIN cases c ON c.y < t.y),
rules AS (SELECT * FROM (SELECT DISTINCT target, e AS me FROM past) JOIN (SELECT DISTINCT target, s AS ms FROM past) USING (target)),
sorted_cases AS (
  SELECT target, me, ms, CASE WHEN e >= me THEN 'large' WHEN s >= ms THEN 'wide' ELSE 'small' END AS class, label, count(*) AS n
  FROM rules JOIN past USING (target) GROUP BY ALL
),
labelled AS (SELECT * FROM sorted_cases QUALIFY row_number() OVER (PARTITION BY target, me, ms, class ORDER BY n DESC, label) = 1),
best AS (
  SELECT target, me, ms, max(label) FILTER (class = 'large') AS large_label, max(label) FILTER (class = 'wide') AS wide_label,
         max(label) FILTER (class = 'small') AS small_label
  FROM labelled GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY target ORDER BY sum(n) DESC, me, ms) = 1
)
SELECT target AS nu_ano_censo, me AS min_enrollment, ms AS min_states, large_label, wide_label, small_label, count(*) AS n_cases,
       count(*) FILTER (label = CASE WHEN e >= me THEN large_label WHEN s >= ms THEN wide_label ELSE small_label END) AS n_right,
       n_right / CAST(n_cases AS DOUBLE) AS agreement
FROM best JOIN cases ON y = target GROUP BY 1, 2, 3, 4, 5, 6"""
)
