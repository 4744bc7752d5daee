"""Connected components of a pair graph, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import prepare



def components(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(id, component) of every id that occurs in ``pairs`` (a, b).

    ``component`` is the smallest id that can be reached.  Every round an id takes the
    smallest label around it and then that label's own label, so long chains halve.
    Each round is written to the shared checkpoint folder.  Ids with a NULL partner are
    left out.
    """
    prepare(pairs.sparkSession)
    pairs = pairs.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("label"))
    for _ in range(max_rounds):
        around = (
            both.join(labels.select(F.col("id").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("label").alias("around"))
        )
        offered = labels.join(around, "id").select("id", F.col("label").alias("old"), F.least("label", "around").alias("label"))
        above = labels.select(F.col("id").alias("label"), F.col("label").alias("above"))
        # The label's own label from the round before: never larger, always in the component.
        stepped = (
            offered.join(above, "label")
            .select("id", F.least("label", "above").alias("label"), "old")
            .withColumn("moved", F.col("label") < F.col("old"))
            .checkpoint()
        )
        labels = stepped.select("id", "label")
        if stepped.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
