"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``. Alternates between linking every
    node's larger and smaller neighbours to its smallest one (Kiveris et al.,
    2014), which ends in stars after about log n rounds. Returns ``node`` and
    ``component`` for every node with a link to another one.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        least = least.select("node", F.least("node", "near").alias("root"))
        large = both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = stored(large.where("a <> b").distinct())
        roots = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        small = large.join(roots, F.col("a") == F.col("node"))
        links = stored(
            small.select(F.col("b").alias("a"), F.col("root").alias("b")).union(roots.select("node", "root")).where("a <> b").distinct()
        )
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stored(links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots))
