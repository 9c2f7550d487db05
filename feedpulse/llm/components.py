"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every linked node that isn't a root.

    ``links`` has the columns ``a`` and ``b``. Each round hangs every node's larger neighbours,
    then its smaller ones, on its smallest neighbour, until all parts are stars; the number of
    rounds grows with the logarithm of a part's size. Links rest in the shared checkpoint folder
    between rounds. Only a count and a checksum reach the driver.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        stars = materialize(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
