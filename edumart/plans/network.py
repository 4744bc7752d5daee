"""Ownership clusters and portfolio similarity between institutions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nonblank_tax_id
from ..operators.graph import connected_components
from ..operators.similarity import SIMILARITY_DECIMALS, top_k_cosine
from ..schemas import CURRENT_YEAR
from .marts import with_model


def ownership_links(registry: DataFrame, membership: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every institution of the registry or the group sheet) and their ownership keys.

    Keys: a non-blank tax id (digits only), a legal entity, a group code (exact text).
    """
    nodes = registry.select("cod_ies").unionByName(membership.select("cod_ies")).where(F.col("cod_ies").isNotNull())
    tax = registry.select("cod_ies", F.concat(F.lit("tax:"), nonblank_tax_id("company_tax_id")).alias("key"))
    entity = registry.select("cod_ies", F.concat(F.lit("entity:"), F.col("cod_mantenedora").cast("string")).alias("key"))
    group = membership.select("cod_ies", F.concat(F.lit("group:"), F.col("group_code")).alias("key"))
    edges = tax.unionByName(entity).unionByName(group).where(F.col("key").isNotNull() & F.col("cod_ies").isNotNull())
    return nodes, edges


def ownership_components(registry: DataFrame, membership: DataFrame) -> DataFrame:
    """Institutions grouped into ownership clusters linked, transitively, through shared keys.

    ``component_id`` is the smallest ``cod_ies`` of the cluster; unlinked
    institutions are clusters of one.
    """
    nodes, edges = ownership_links(registry, membership)
    comp = connected_components(nodes, edges, "cod_ies", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        "cod_ies", F.col("component").alias("component_id"), "component_size"
    )


def portfolio_vectors(courses: DataFrame, year: str = CURRENT_YEAR) -> DataFrame:
    """Per institution, enrollment by general area (NULL enrollment as 0); all-zero portfolios dropped."""
    v = (
        courses.where((F.col("nu_ano_censo") == year) & F.col("co_cine_area_geral").isNotNull())
        .groupBy("cod_ies", "co_cine_area_geral")
        .agg(F.sum(F.coalesce(F.col("qt_mat"), F.lit(0))).cast("double").alias("weight"))
    )
    nonzero = v.groupBy("cod_ies").agg(F.sum(F.col("weight") * F.col("weight")).alias("_sq")).where(F.col("_sq") > 0)
    return v.join(nonzero.select("cod_ies"), "cod_ies", "left_semi")


def institution_similarity(courses: DataFrame, k: int = 5, year: str = CURRENT_YEAR, block_size: int = 2000) -> DataFrame:
    """For each current institution, the ``k`` institutions with the most similar portfolio by area.

    ``block_size`` is the number of institutions per block in the exact
    block-against-block search (see :func:`top_k_cosine`).
    """
    v = portfolio_vectors(courses, year).select(
        F.col("cod_ies").alias("item"), F.col("co_cine_area_geral").alias("dim"), "weight"
    )
    return top_k_cosine(v, k, block_size).select(
        F.col("item").alias("cod_ies"), "neighbor", "similarity", "rank"
    )


# ------------------------------------------------------------------ reference SQL
INSTITUTION_SIMILARITY_SQL = with_model(
    f"""SELECT cod_ies, neighbor, similarity, rnk AS rank FROM (
  SELECT x.cod_ies, y.cod_ies AS neighbor,
         round(coalesce(p.dot, 0) / (x.nrm * y.nrm), {SIMILARITY_DECIMALS}) AS similarity,
         CAST(row_number() OVER (PARTITION BY x.cod_ies
              ORDER BY round(coalesce(p.dot, 0) / (x.nrm * y.nrm), {SIMILARITY_DECIMALS}) DESC, y.cod_ies) AS BIGINT) AS rnk
  FROM n x JOIN n y ON x.cod_ies <> y.cod_ies
  LEFT JOIN pairs p ON p.a = x.cod_ies AND p.b = y.cod_ies
) r WHERE rnk <= 5""",
    f"""
v AS (SELECT cod_ies, co_cine_area_geral AS area, CAST(sum(coalesce(qt_mat, 0)) AS DOUBLE) AS w
      FROM market_courses WHERE nu_ano_censo = '{CURRENT_YEAR}' AND co_cine_area_geral IS NOT NULL GROUP BY 1, 2),
n AS (SELECT cod_ies, sqrt(sum(w * w)) AS nrm FROM v GROUP BY 1 HAVING sum(w * w) > 0),
pairs AS (SELECT a.cod_ies AS a, b.cod_ies AS b, sum(a.w * b.w) AS dot FROM v a JOIN v b ON a.area = b.area GROUP BY 1, 2)""",
)

# Components by reachability over shared keys (DuckDB recursive query; small inputs only).
OWNERSHIP_COMPONENTS_SQL = """
WITH RECURSIVE
nodes AS (SELECT cod_ies FROM registry_snapshots WHERE cod_ies IS NOT NULL
          UNION SELECT cod_ies FROM group_membership WHERE cod_ies IS NOT NULL),
edges AS (
  SELECT cod_ies, 'tax:' || nullif(regexp_replace(company_tax_id, '[^0-9]', '', 'g'), '') AS k FROM registry_snapshots
  UNION SELECT cod_ies, 'entity:' || CAST(cod_mantenedora AS VARCHAR) FROM registry_snapshots
  UNION SELECT cod_ies, 'group:' || group_code FROM group_membership
),
links AS (SELECT DISTINCT a.cod_ies AS src, b.cod_ies AS dst FROM edges a JOIN edges b ON a.k = b.k
          WHERE a.k IS NOT NULL AND a.cod_ies IS NOT NULL AND b.cod_ies IS NOT NULL),
reach(src, dst) AS (
  SELECT cod_ies, cod_ies FROM nodes
  UNION SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
)
SELECT src AS cod_ies, min(dst) AS component_id, CAST(count(DISTINCT dst) AS BIGINT) AS component_size
FROM reach GROUP BY src
"""
