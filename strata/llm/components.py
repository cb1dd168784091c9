"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id, as (id, component); members only, not the smallest itself.

    ``links`` has columns a and b.  Stars form around ever smaller ids: each id
    first hands its minimum to its larger neighbours, then to its smaller ones.
    The number of passes grows with the logarithm of the graph's diameter.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct(),
        "links",
    )
    while True:
        # Done when every id points to one other only, and none of those points on itself.
        forked = edges.groupBy("id").count().where("count > 1").select("id")
        unsettled = edges.select(F.col("to").alias("id")).distinct().union(forked)
        if edges.join(unsettled, "id", "left_semi").isEmpty():
            return edges.withColumnRenamed("to", "component")
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("low")).withColumn("low", F.least("low", "id"))
        large = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        large = large.where("id <> to").distinct()
        least = large.groupBy("id").agg(F.min("to").alias("low"))
        small = large.join(least, "id").select(
            F.explode(F.array(F.struct("id", "low"), F.struct(F.col("to").alias("id"), "low"))).alias("e")
        )
        edges = stored(small.select("e.id", F.col("e.low").alias("to")).where("id <> to").distinct(), "links")
