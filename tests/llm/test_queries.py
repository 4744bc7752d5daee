"""The queries over the given tables: results that hold for any table."""

from pyspark.sql import functions as F

from edumart.llm import queries


def test_filter_orders_account_for_every_document(spark, sf0001):
    rows = queries.filter_overlaps(spark, sf0001).cache()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    parts = {r.lang or "": r["count"] for r in docs.groupBy("lang").count().collect()}
    ends = rows.where("step = 5").select("part", "kept").distinct().collect()
    assert len(ends) == len(parts) and rows.count() == 600 * len(parts)
    removed = rows.groupBy("part", "filter_order").agg(F.sum("removed").alias("removed"), F.min("kept").alias("kept"))
    assert all(r.removed + r.kept == parts[r.part] for r in removed.collect())


def test_personal_data_counts_agree_with_the_spans(spark, sf0001):
    rows = queries.personal_data_spans(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for r in rows:
        kinds = [s.split(":")[0] for s in r.spans.split(",") if s]
        assert all(kinds.count(k) >= r[f"n_{k}"] for k in ("email", "ip", "card", "phone"))
    assert sum(r.n_ip for r in rows) > 0
