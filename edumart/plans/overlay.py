"""Commercial overlay: customer status from contracts, cluster lookups, owners and group rules.

Lookups keep plain left-join semantics: a repeated lookup row multiplies mart
rows.  ``grain_violations`` reports such repeats instead of dropping them
silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    active_contract_flag,
    classify_status,
    nonblank_tax_id,
    normalize_tax_id,
    status_from_rank,
    status_rank,
    tax_id_join_key,
)
from ..operators.relational import SALT_BUCKETS, lookup_join, row_bucket
from ..schemas import ACTIVE_CONTRACT_STATUSES, DEFAULT_EXECUTIVE
from .staging import STAGE_INSTITUTIONS_CTE


def contract_rollup(contracts: DataFrame) -> DataFrame:
    """Per normalized tax id: ``has_active`` (any contract in force or renewing) and ``n_contracts``.

    NULL ids form one group and ids without digits ('' after normalizing)
    another.  A partial aggregate runs before the shuffle, so a legal entity with
    many contracts costs one row per map task.
    """
    return (
        contracts.select(
            normalize_tax_id("company_tax_id").alias("company_tax_id"),
            active_contract_flag("contract_status").alias("_active"),
        )
        .groupBy("company_tax_id")
        .agg(F.max("_active").cast("bigint").alias("has_active"), F.count(F.lit(1)).alias("n_contracts"))
    )


def customer_status(contracts: DataFrame) -> DataFrame:
    """One row per normalized tax id, ``ACTIVE`` or ``INACTIVE``; never ``NEVER``."""
    return contract_rollup(contracts).select(
        "company_tax_id", classify_status("has_active").alias("vendor_customer_status")
    )


def group_cluster_lookup(raw: DataFrame) -> DataFrame:
    """Commercial cluster of each group, as supplied (repeats and conflicts kept)."""
    return raw.select("group_code", "cluster_grupo")


def holding_cluster_lookup(raw: DataFrame) -> DataFrame:
    """Commercial cluster of each controlling legal entity, id as stored."""
    return raw.select("company_tax_id", "cluster_mant")


# ----------------------------------------------------------------- mart lookups
def attach_group_membership(ies: DataFrame, membership: DataFrame | None) -> DataFrame:
    """Overlay the commercial group sheet by ``cod_ies``; an institution in two groups gives two rows."""
    if membership is None:
        return ies.withColumn("group_code", F.lit(None).cast("string"))
    return lookup_join(ies, membership.select("cod_ies", "group_code"), ["cod_ies"])


def attach_customer_status(ies: DataFrame, status: DataFrame, safe_keys: bool = False) -> DataFrame:
    """Add ``vendor_customer_status`` by tax id; ``NEVER`` when no contract matches.

    Default key: the tax id with NULL read as '' and non-digits removed, so rows
    without a tax id match contracts whose id has no digits.  With ``safe_keys``
    a blank key matches nothing.

    Older census years all carry a NULL tax id, so the '' key holds most of the
    mart.  Those rows are spread over salt buckets and the single '' status row
    (``status`` is keyed by id) is replicated once per bucket, so the hot key is
    split evenly across reducers at the cost of at most ``SALT_BUCKETS`` lookup rows.
    """
    key = tax_id_join_key("company_tax_id")
    if safe_keys:
        key = F.when(key != "", key)
    keyed = ies.withColumn("_tax_key", key)
    blank = F.col("_tax_key") == ""
    keyed = keyed.withColumn(
        "_salt",
        F.when(F.col("_tax_key").isNotNull() & ~blank, F.lit(0)).otherwise(
            row_bucket([c for c in ("cod_ies", "nu_ano_censo") if c in ies.columns] or ies.columns)
        ),
    )
    buckets = F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))
    lookup = status.select(
        F.col("company_tax_id").alias("_tax_key"),
        F.col("vendor_customer_status").alias("_status"),
        F.explode(F.when(F.col("company_tax_id") == "", buckets).otherwise(F.array(F.lit(0)))).alias("_salt"),
    )
    out = keyed.join(lookup, ["_tax_key", "_salt"], "left")
    return out.withColumn("vendor_customer_status", F.coalesce("_status", F.lit("NEVER"))).drop("_status", "_tax_key", "_salt")


def attach_quality(ies: DataFrame, quality: DataFrame) -> DataFrame:
    """Quality index of the same institution and the same year (no as-of carry-forward)."""
    q = quality.select(
        "cod_ies", F.col("ano_igc").alias("nu_ano_censo"), "igc_continuo", "igc_faixa"
    )
    return lookup_join(ies, q, ["cod_ies", "nu_ano_censo"])


def attach_group_cluster(ies: DataFrame, clusters: DataFrame) -> DataFrame:
    """Cluster label of the row's non-NULL group, exact text."""
    return lookup_join(ies, clusters.select("group_code", "cluster_grupo"), ["group_code"])


def attach_holding_cluster(ies: DataFrame, clusters: DataFrame, safe_keys: bool = False) -> DataFrame:
    """Cluster label of the controlling legal entity.

    Default: the holding id as stored equals the mart's join key, only when the
    row has a tax id.  With ``safe_keys`` both sides are normalized and blank ids
    match nothing.  Rows that cannot match skip the shuffle.
    """
    if safe_keys:
        keyed = ies.withColumn("_holding_key", nonblank_tax_id("company_tax_id"))
        h = clusters.select(nonblank_tax_id("company_tax_id").alias("_holding_key"), "cluster_mant")
    else:
        keyed = ies.withColumn(
            "_holding_key", F.when(F.col("company_tax_id").isNotNull(), tax_id_join_key("company_tax_id"))
        )
        h = clusters.select(F.col("company_tax_id").alias("_holding_key"), "cluster_mant")
    return lookup_join(keyed, h, ["_holding_key"]).drop("_holding_key")


def default_executive(df: DataFrame, label: str = DEFAULT_EXECUTIVE) -> DataFrame:
    return df.withColumn("executivo", F.lit(label))


def attach_executive(mart: DataFrame, executives: DataFrame, label: str = DEFAULT_EXECUTIVE) -> DataFrame:
    """Replace the default owner by the executive(s) of the row's group.

    A group with two executive rows gives two output rows; rows without a group
    or an assignment keep ``label``.
    """
    e = executives.select("group_code", F.col("executivo").alias("_owner"))
    out = lookup_join(mart.drop("executivo"), e, ["group_code"])
    return out.withColumn("executivo", F.coalesce("_owner", F.lit(label))).drop("_owner")


def sibling_status(mart: DataFrame, year_col: str = "nu_ano_censo") -> DataFrame:
    """Add ``group_customer_status``: the best status among the rows of the same group and year.

    The best status per (group, year) is an aggregate joined back on the group
    and the year (NULL years form one year of their own), so rows without a group
    are never pooled together: they keep their own status.
    """
    year_key = F.coalesce(F.col(year_col), F.lit("\u0000"))
    best = (
        mart.where(F.col("group_code").isNotNull())
        .groupBy("group_code", year_key.alias("_year_key"))
        .agg(F.max(status_rank("vendor_customer_status")).alias("_best"))
    )
    joined = lookup_join(mart.withColumn("_year_key", year_key), best, ["group_code", "_year_key"])
    return joined.withColumn(
        "group_customer_status", F.coalesce(status_from_rank("_best"), F.col("vendor_customer_status"))
    ).drop("_best", "_year_key")


# -------------------------------------------------------------- cluster rules
# A rule is (label, condition); the first condition that holds labels the group.
# Conditions are SQL expressions (or Columns) over enrollment, n_states and n_tax_ids;
# None is the fallback label.
DEFAULT_CLUSTER_RULES: list[tuple[str, str | Column | None]] = [
    ("A", "enrollment >= 50000"),
    ("B", "n_states >= 3"),
    ("C", "n_tax_ids >= 2"),
    ("D", None),
]


def apply_rules(rules: Sequence[tuple[str, str | Column | None]]) -> Column:
    """First matching rule's label as a CASE expression."""
    expr = None
    for label, cond in rules:
        if isinstance(cond, str):
            cond = F.expr(cond)
        if cond is None:
            return F.lit(label) if expr is None else expr.otherwise(F.lit(label))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def group_cluster_assignment(
    staged: DataFrame,
    courses: DataFrame,
    membership: DataFrame,
    rules: Sequence[tuple[str, str | Column | None]] = DEFAULT_CLUSTER_RULES,
) -> DataFrame:
    """Label every group in every census year by enrollment, spread and ownership.

    Members are the distinct (group, institution) pairs of the sheet.  Per group
    and year: ``enrollment`` sums ``qt_mat`` of all member course rows (0 if
    none), ``n_states`` counts distinct member states, ``n_tax_ids`` distinct
    non-blank normalized tax ids.  Course rows are pre-aggregated per
    institution-year before they meet the membership, so a large institution costs
    one row per year in the join.
    """
    members = membership.where(F.col("group_code").isNotNull()).select("group_code", "cod_ies").distinct()
    inst = (
        staged.where(F.col("nu_ano_censo").isNotNull())
        .select("cod_ies", "nu_ano_censo", "sg_uf", nonblank_tax_id("company_tax_id").alias("_tax"))
    )
    per_group = (
        members.join(inst, "cod_ies", "inner")
        .groupBy("group_code", "nu_ano_censo")
        .agg(
            F.count_distinct("sg_uf").alias("n_states"),
            F.count_distinct("_tax").alias("n_tax_ids"),
        )
    )
    enrol_inst = (
        courses.where(F.col("nu_ano_censo").isNotNull())
        .groupBy("cod_ies", "nu_ano_censo")
        .agg(F.sum("qt_mat").alias("_mat"))
    )
    enrol = (
        members.join(enrol_inst, "cod_ies", "inner")
        .groupBy("group_code", "nu_ano_censo")
        .agg(F.sum("_mat").alias("enrollment"))
    )
    out = per_group.join(enrol, ["group_code", "nu_ano_censo"], "left")
    out = out.withColumn("enrollment", F.coalesce("enrollment", F.lit(0)).cast("bigint"))
    return out.select(
        "group_code",
        "nu_ano_censo",
        "enrollment",
        "n_states",
        "n_tax_ids",
        apply_rules(rules).alias("computed_cluster"),
    )


# ------------------------------------------------------------------ reference SQL
_ACTIVE_IN = ", ".join(f"'{s}'" for s in ACTIVE_CONTRACT_STATUSES)

CONTRACT_ROLLUP_CTE = f"""
contract_rollup AS (
  SELECT regexp_replace(company_tax_id, '[^0-9]', '', 'g') AS company_tax_id,
         CAST(max(CASE WHEN contract_status IN ({_ACTIVE_IN}) THEN 1 ELSE 0 END) AS BIGINT) AS has_active,
         CAST(count(*) AS BIGINT) AS n_contracts
  FROM customer_contracts GROUP BY 1
),
customer_status AS (
  SELECT company_tax_id,
         if(has_active = 1, 'ACTIVE', 'INACTIVE') AS vendor_customer_status
  FROM contract_rollup
)"""

CONTRACT_ROLLUP_SQL = "WITH " + CONTRACT_ROLLUP_CTE + "\nSELECT * FROM contract_rollup"
CUSTOMER_STATUS_SQL = "WITH " + CONTRACT_ROLLUP_CTE + "\nSELECT * FROM customer_status"
GROUP_CLUSTER_LOOKUP_SQL = "SELECT group_code, cluster_grupo FROM group_clusters"
HOLDING_CLUSTER_LOOKUP_SQL = "SELECT company_tax_id, cluster_mant FROM holding_clusters"


def assign_clusters(
    staged: DataFrame,
    courses: DataFrame,
    membership: DataFrame,
    rules: Sequence[tuple[str, str | Column | None]],
) -> DataFrame:
    """Label groups per census year with caller-supplied ordered rules (first match wins).

    Rules see ``enrollment``, ``n_states`` and ``n_tax_ids``; see
    :func:`group_cluster_assignment`.
    """
    return group_cluster_assignment(staged, courses, membership, rules)


def cluster_backtest(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    """Computed cluster labels against the stored ones, counted per year.

    Every stored label row of a group is a match, so a group with two stored
    labels counts under both; a group without a stored label counts under NULL.
    """
    stored = clusters.select("group_code", F.col("cluster_grupo").alias("stored_cluster"))
    return (
        assigned.join(stored, "group_code", "left")
        .groupBy("nu_ano_censo", "stored_cluster", "computed_cluster")
        .agg(F.count(F.lit(1)).alias("n_groups"))
    )


def _assignment_sql() -> str:
    rules = []
    for label, cond in DEFAULT_CLUSTER_RULES:
        rules.append(f"ELSE '{label}'" if cond is None else f"WHEN {cond} THEN '{label}'")
    return f"""
members AS (SELECT DISTINCT group_code, cod_ies FROM group_membership WHERE group_code IS NOT NULL),
grp AS (
  SELECT m.group_code, s.nu_ano_censo, CAST(count(DISTINCT s.sg_uf) AS BIGINT) AS n_states,
         CAST(count(DISTINCT nullif(regexp_replace(s.company_tax_id, '[^0-9]', '', 'g'), '')) AS BIGINT) AS n_tax_ids
  FROM members m JOIN stage_institutions s ON s.cod_ies = m.cod_ies
  WHERE s.nu_ano_censo IS NOT NULL GROUP BY 1, 2
),
enr AS (
  SELECT m.group_code, c.nu_ano_censo, sum(c.qt_mat) AS enrollment
  FROM members m JOIN census_courses c ON c.cod_ies = m.cod_ies
  WHERE c.nu_ano_censo IS NOT NULL GROUP BY 1, 2
),
group_cluster_assignment AS (
  SELECT group_code, nu_ano_censo, enrollment, n_states, n_tax_ids, CASE {' '.join(rules)} END AS computed_cluster
  FROM (SELECT g.group_code, g.nu_ano_censo, CAST(coalesce(e.enrollment, 0) AS BIGINT) AS enrollment, g.n_states, g.n_tax_ids
        FROM grp g LEFT JOIN enr e ON e.group_code = g.group_code AND e.nu_ano_censo = g.nu_ano_censo) x
)"""


GROUP_CLUSTER_ASSIGNMENT_CTE = _assignment_sql()
GROUP_CLUSTER_ASSIGNMENT_SQL = "WITH " + STAGE_INSTITUTIONS_CTE + "," + GROUP_CLUSTER_ASSIGNMENT_CTE + "\nSELECT * FROM group_cluster_assignment"

CLUSTER_BACKTEST_SQL = (
    "WITH "
    + STAGE_INSTITUTIONS_CTE
    + ","
    + GROUP_CLUSTER_ASSIGNMENT_CTE
    + """
SELECT a.nu_ano_censo, c.cluster_grupo AS stored_cluster, a.computed_cluster, CAST(count(*) AS BIGINT) AS n_groups
FROM group_cluster_assignment a LEFT JOIN group_clusters c ON c.group_code = a.group_code
GROUP BY 1, 2, 3"""
)


def group_cluster_drift(assigned: DataFrame) -> DataFrame:
    """Groups whose computed cluster changes from one census year to the next, with the measures behind it.

    Reads the output of :func:`group_cluster_assignment`; the previous year is the
    immediately preceding one (a gap year gives no comparison).  Tax ids exist
    only in the current year, so a change into the ownership rule there can
    reflect data availability rather than a real change of owners.
    """
    from ..operators.relational import previous_year_values

    prev = previous_year_values(
        assigned,
        ["group_code"],
        {
            "prev_cluster": "computed_cluster",
            "prev_enrollment": "enrollment",
            "prev_n_states": "n_states",
            "prev_n_tax_ids": "n_tax_ids",
        },
    )
    return prev.where(F.col("prev_cluster").isNotNull() & (F.col("prev_cluster") != F.col("computed_cluster"))).select(
        "group_code",
        "nu_ano_censo",
        "prev_cluster",
        "computed_cluster",
        "prev_enrollment",
        "enrollment",
        "prev_n_states",
        "n_states",
        "prev_n_tax_ids",
        "n_tax_ids",
    )


GROUP_CLUSTER_DRIFT_SQL = (
    "WITH "
    + STAGE_INSTITUTIONS_CTE
    + ","
    + GROUP_CLUSTER_ASSIGNMENT_CTE
    + """
SELECT g.group_code, g.nu_ano_censo, p.computed_cluster AS prev_cluster, g.computed_cluster,
       p.enrollment AS prev_enrollment, g.enrollment, p.n_states AS prev_n_states, g.n_states,
       p.n_tax_ids AS prev_n_tax_ids, g.n_tax_ids
FROM group_cluster_assignment g
JOIN group_cluster_assignment p
  ON p.group_code = g.group_code AND CAST(p.nu_ano_censo AS INT) = CAST(g.nu_ano_censo AS INT) - 1
WHERE p.computed_cluster <> g.computed_cluster"""
)
