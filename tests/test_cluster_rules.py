"""The search for group-cluster thresholds, against trying every pair of thresholds."""

import random
from collections import Counter

import pytest

from edumart.plans.cluster_rules import cluster_rule_search


def tried_out(assigned, clusters):
    """The best rule of every year, found by trying all pairs of thresholds on the years before."""
    labels = {(g, c) for g, c in clusters if g is not None and c is not None}
    cases = [(y, e, s, c) for g, y, e, s in assigned for h, c in labels if g == h]
    out = set()
    for year in {y for y, *_ in cases}:
        past = [case for case in cases if case[0] < year]
        rules = []
        for least_e, least_s in {(a[1], b[2]) for a in past for b in past}:
            kind = lambda e, s: 0 if e >= least_e else 1 if s >= least_s else 2
            counts = Counter((kind(e, s), c) for _, e, s, c in past)
            best = [min(((-n, c) for (k, c), n in counts.items() if k == i), default=(0, None)) for i in range(3)]
            rules.append((sum(n for n, _ in best), least_e, least_s, [c for _, c in best]))
        if rules:
            _, least_e, least_s, given = min(rules)
            own = [(0 if e >= least_e else 1 if s >= least_s else 2, c) for y, e, s, c in cases if y == year]
            n_right = sum(given[k] == c for k, c in own)
            out.add((year, least_e, least_s, *given, len(own), n_right, n_right / len(own)))
    return out


@pytest.fixture(scope="module")
def tables():
    """Groups of few different sizes, so that enrollments repeat and counts tie; some have two labels, or none."""
    pick = random.Random(5)
    assigned = [(f"g{g}", str(y), pick.choice([0, 0, 5, 10, 20, 40]), pick.randint(0, 4)) for y in (2018, 2019, 2021, 2022) for g in range(14)]
    clusters = [(f"g{g}", pick.choice(["a", "B", "c"])) for g in range(12) for _ in range(2)]
    return assigned, [*clusters, ("g12", None), (None, "a"), ("elsewhere", "d"), clusters[0]]


def searched(spark, assigned, clusters):
    return cluster_rule_search(
        spark.createDataFrame(assigned, "group_code string, nu_ano_censo string, enrollment long, n_states long"),
        spark.createDataFrame(clusters, "group_code string, cluster_grupo string"),
    )


def test_finds_the_best_pair_of_thresholds(spark, tables):
    found = [tuple(r) for r in searched(spark, *tables).collect()]
    assert len(found) == 3 and set(found) == tried_out(*tables)


def test_no_rule_without_earlier_years_or_labels(spark, tables):
    assigned, clusters = tables
    assert searched(spark, [a for a in assigned if a[1] == "2018"], clusters).count() == 0
    assert searched(spark, assigned, [("g1", None)]).count() == 0


def test_cost_of_the_search_follows_the_number_of_groups(spark, tables):
    plan = searched(spark, *tables)._jdf.queryExecution().executedPlan().toString()
    # A frame from the current row to the end is summed anew for every row.
    assert "currentrow$(), unboundedfollowing$()" not in plan
    # All pairs of thresholds are compared within one shuffle by year and number of states.
    assert sum("Exchange hashpartitioning(" in line and "min_states" in line for line in plan.splitlines()) == 1
