"""Exact and approximate grouped quantiles that never put a whole group in one task.

``exact`` returns linearly interpolated (type 7) quantiles, the definition of R's
default and of Spark's ``percentile``, but without ``percentile``'s per-group map
of every distinct value:

1. every value falls into a bin, a few percent wide, whose number rises with the value
   (one bin for all, where the distinct values have to be counted as well).
   Rows are counted per (group, bin), which combines map-side to a small table; its
   running totals tell which bins hold the wanted ranks;
2. only the values of those bins go on: they are counted, which combines ties, and
   range-partitioned by (group, value), so that a bin with most of a huge group is
   spread over many tasks, each holding a contiguous slice of it;
3. per (task, bin) slice totals give every slice's starting rank (a table with one row
   per slice);
4. the slices that contain a wanted rank are ranked with a window, and each window is at
   most one task's slice.

``approximate`` uses ``percentile_approx``'s bounded sketches for groups so large
that even one sort of their distinct values is too much.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

_G = "_grp"
# Bins for each factor e between two values, and a bound of the logarithm of any double.
BINS_PER_E = 32
MOST_LOG = 800


def _groups(keys):
    return [_G] + list(keys)


def _bin(v: Column) -> Column:
    """A whole number that never falls as ``v`` rises: its sign and the rounded logarithm of its size."""
    size = F.least(F.floor(F.log(F.abs(v)) * F.lit(float(BINS_PER_E))), F.lit(MOST_LOG * BINS_PER_E)) + F.lit(MOST_LOG * BINS_PER_E + 1)
    return F.when(v == 0, F.lit(0)).when(v > 0, size).otherwise(-size).cast("int")


def exact(df: DataFrame, keys: list[str], value: str, probs, partitions: int | None = None, distinct: bool = True) -> DataFrame:
    """``(keys..., n, n_distinct, quantiles)`` per group of non-null, non-NaN values.

    Without ``distinct`` there is no ``n_distinct``, and only values near the quantiles are shuffled and sorted;
    ``df`` is then read twice, so it should be stored.
    """
    probs = [float(p) for p in probs]
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = _groups(keys)
    base = df.select(F.lit(0).alias(_G), *keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    b = [*g, "_bin"]

    def in_ranges(rows: DataFrame) -> DataFrame:
        counted = rows.groupBy(*b, "_v").agg(F.count(F.lit(1)).alias("_c"))
        # Stored, because ranges are sampled: planned twice, they need not be the same.
        return stage(counted.repartitionByRange(parts, *g, "_v").withColumn("_pid", F.spark_partition_id()), "ranges")

    if distinct:  # every value is counted anyway, so one bin holds them all
        ranged = in_ranges(base.withColumn("_bin", F.lit(0)))
        bins = ranged.groupBy(*b).agg(F.sum("_c").alias("_bin_n"), F.count(F.lit(1)).alias("_bin_d"))
    else:
        binned = base.withColumn("_bin", _bin(F.col("_v")))
        bins = stage(binned.groupBy(*b).agg(F.count(F.lit(1)).alias("_bin_n"), F.lit(0).alias("_bin_d")), "bins")
    lower = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bin_starts = bins.withColumn("_bin_start", F.coalesce(F.sum("_bin_n").over(lower), F.lit(0)))
    totals = bins.groupBy(*g).agg(F.sum("_bin_n").alias("n"), F.sum("_bin_d").alias("n_distinct"))

    wanted = [F.struct(F.lit(i).alias("_i"), F.lit(p).alias("_p")) for i, p in enumerate(probs)]
    h = (F.col("n") - 1) * F.col("t._p")
    lo = F.floor(h)
    ranks = totals.select(*g, "n", F.explode(F.array(*wanted)).alias("t")).select(
        *g,
        F.col("t._i").alias("_i"),
        (h - lo).alias("_frac"),
        F.explode(F.array(lo, F.least(lo + 1, F.col("n") - 1))).alias("_r"),
    )
    ranks = ranks.withColumn("_which", F.row_number().over(Window.partitionBy(*g, "_i").orderBy("_r")) - 1)
    # At most two rows per group and probability.
    ranks = stage(ranks.join(bin_starts, g).where(
        (F.col("_bin_start") <= F.col("_r")) & (F.col("_r") < F.col("_bin_start") + F.col("_bin_n"))
    ).select(*g, "_bin", "_i", "_which", "_frac", (F.col("_r") - F.col("_bin_start")).alias("_r")), "ranks")

    if not distinct:
        ranged = in_ranges(binned.join(ranks.select(*b).distinct(), b, "left_semi"))
    slices = ranged.groupBy("_pid", *b).agg(F.sum("_c").alias("_slice_n"))
    before = Window.partitionBy(*b).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_slice_start", F.coalesce(F.sum("_slice_n").over(before), F.lit(0)))
    # The size of ``targets`` follows the number of groups, so no broadcast is forced: adaptive
    # execution broadcasts it when its measured size is small and shuffles it otherwise.
    targets = ranks.join(slices, b).where(
        (F.col("_slice_start") <= F.col("_r")) & (F.col("_r") < F.col("_slice_start") + F.col("_slice_n"))
    ).select(*b, "_pid", "_i", "_which", "_frac", (F.col("_r") - F.col("_slice_start")).alias("_local"))
    in_slice = Window.partitionBy("_pid", *b).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        ranged.join(targets.select("_pid", *b).distinct(), ["_pid", *b], "left_semi")
        .withColumn("_cum", F.sum("_c").over(in_slice))
    )
    picked = ranked.join(targets, ["_pid", *b]).where(
        (F.col("_cum") - F.col("_c") <= F.col("_local")) & (F.col("_local") < F.col("_cum"))
    )
    per_prob = picked.groupBy(*g, "_i").agg(
        F.max(F.when(F.col("_which") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_hi"),
        F.max("_frac").alias("_frac"),
    ).select(
        *g,
        "_i",
        F.when(F.col("_hi").isNull() | (F.col("_frac") == 0), F.col("_lo"))
        .otherwise(F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
        .alias("_q"),
    )
    arrays = per_prob.groupBy(*g).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"_q{i}") for i in range(len(probs))]
    )
    counts = ["n", "n_distinct"] if distinct else ["n"]
    return totals.join(arrays, g).select(
        *keys, *[F.col(c).cast("long").alias(c) for c in counts],
        F.array(*[F.col(f"_q{i}") for i in range(len(probs))]).alias("quantiles"),
    )


def approximate(df: DataFrame, keys: list[str], value: str, probs, relative_error: float = 0.001) -> DataFrame:
    """Like ``exact`` but inner quantiles from a sketch with rank error at most
    ``relative_error * n``; probability 0 and 1 stay the exact minimum and maximum."""
    accuracy = int(math.ceil(1.0 / relative_error))
    inner = [p for p in probs if 0.0 < p < 1.0]
    v = F.col(value).cast("double")
    base = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    aggs = [F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")]
    if inner:
        aggs.append(F.percentile_approx("_v", inner, accuracy).alias("_inner"))
    grouped = base.groupBy(*keys).agg(*aggs)
    items = []
    k = 0
    for p in probs:
        if p <= 0.0:
            items.append(F.col("_min"))
        elif p >= 1.0:
            items.append(F.col("_max"))
        else:
            items.append(F.get(F.col("_inner"), k))
            k += 1
    # A sketch answer for a larger probability is never smaller, so the array stays sorted;
    # greatest/least only guard the exact extremes against a sketch value.
    arr = F.array(*[F.least(F.greatest(x, F.col("_min")), F.col("_max")) for x in items])
    return grouped.select(*keys, F.col("n").cast("long").alias("n"), arr.alias("quantiles"))
