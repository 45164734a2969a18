"""Weighted quantiles of many groups at once, by narrowing histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.session import stored

# A key has 42 bits; each of three passes settles 14 of them.
KEY_BITS = 42
STEP = 14
# A lookup table of at most this many rows is broadcast.
MAX_BROADCAST_ROWS = 100_000


def small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if a count shows that it has few rows; else a plain join follows."""
    return F.broadcast(df) if df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else df


def weighted_cuts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``node`` the ``cut`` for which the rows with ``key < cut`` weigh closest to ``amount``.

    ``rows`` has ``node``, ``key`` (a long from 0 to 2^42 - 1) and ``size``;
    ``wanted`` has ``node`` and ``amount``.  Every pass sums the sizes in
    2^14 bins of each node's remaining key range and goes on inside the bin
    where the amount is reached, so no node's rows are ever gathered or
    sorted.  Nodes whose amount is not positive get no row.
    """
    state = wanted.filter("amount > 0").select("node", F.col("amount").cast("double"), F.lit(0).cast("long").alias("bin"), F.lit(0.0).alias("below"))
    for shift in range(KEY_BITS - STEP, -1, -STEP):
        inside = rows.join(small(state), "node").filter(F.shiftright("key", shift + STEP) == F.col("bin"))
        bins = inside.groupBy("node", "amount", "below", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("weight"))
        running = Window.partitionBy("node").orderBy("bin")
        upto = bins.withColumn("upto", F.col("below") + F.sum("weight").over(running)).withColumn("last", F.lead("bin").over(running).isNull())
        start = F.col("upto") - F.col("weight")
        reached = upto.filter((start < F.col("amount")) & ((F.col("upto") >= F.col("amount")) | F.col("last")))
        state = stored(reached.select("node", "amount", "bin", start.alias("below"), "upto"), "cuts")
    nearer_after = F.col("upto") - F.col("amount") <= F.col("amount") - F.col("below")
    return state.select("node", (F.col("bin") + nearer_after.cast("long")).alias("cut"))
