"""Exact global ranks without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are
spread over buckets that follow the sort order, each bucket is ranked on its
own, and a bucket's offset (the rows in all earlier buckets) is added. The
bucket table is small (one row per bucket), and ranks are exact however the
buckets fall: buckets only spread the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantile buckets of rank_by_key: each row compares its key with every bound.
DEFAULT_BUCKETS = 1024
# Buckets of a key uniform on (0, 1): cheap to compute, so many, keeping each
# bucket's window small at any scale; the offset table has one row per bucket.
UNIFORM_BUCKETS = 65536


def rank_by_buckets(df: DataFrame, bucket: Column, order: list[Column], name: str = "rank",
                    partition: list[str] | None = None) -> DataFrame:
    """Adds ``name`` = 1-based rank by ``order`` within ``partition`` (default: whole table).

    ``bucket`` must be non-decreasing in ``order``: rows of a lower bucket sort
    before rows of a higher one.
    """
    partition = list(partition or [])
    with_b = df.withColumn("_rb", bucket)
    sizes = with_b.groupBy(*partition, "_rb").agg(F.count(F.lit(1)).alias("_rc"))
    running = (Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0)))
    running = running.orderBy("_rb").rowsBetween(Window.unboundedPreceding, 0)
    offsets = sizes.select(*partition, "_rb", (F.sum("_rc").over(running) - F.col("_rc")).alias("_ro"))
    inside = Window.partitionBy(*partition, "_rb").orderBy(*order)
    return (with_b.join(offsets, [*partition, "_rb"])
            .withColumn(name, (F.col("_ro") + F.row_number().over(inside)).cast("bigint"))
            .drop("_rb", "_ro"))


def _count_below(bounds: Column, key: Column, base: Column, positions: list[int], n_bounds: int) -> Column:
    """How many of ``bounds[base + p]`` for the ascending literal ``positions`` are below ``key``,
    by a binary search unrolled into a small nested CASE; positions past ``n_bounds`` count as above."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        pos = base + F.lit(positions[mid - 1])
        below = (pos <= F.lit(n_bounds)) & (F.element_at(bounds, F.least(pos, F.lit(n_bounds))) < key)
        return F.when(below, search(mid, hi)).otherwise(search(lo, mid - 1))
    return search(0, len(positions))


def with_bound_bucket(df: DataFrame, bounds: str, key: Column, n_bounds: int, name: str = "_rb") -> DataFrame:
    """Adds ``name`` = how many of the ascending ``bounds`` (an array column of
    ``n_bounds`` values) are below ``key``; a null key lands in bucket 0.

    Two small binary searches in generated code: first over every ``side``-th
    bound (side about sqrt(n_bounds)), then over the bounds inside that step,
    so a row does about log2(n_bounds) lookups.
    """
    side = 1
    while side * side < n_bounds + 1:
        side += 1
    coarse = _count_below(F.col(bounds), key, F.lit(0), [side * k for k in range(1, side)], n_bounds)
    out = df.withColumn("_coarse", coarse)
    start = F.col("_coarse") * F.lit(side)
    fine = _count_below(F.col(bounds), key, start, list(range(1, side)), n_bounds)
    return out.withColumn(name, (start + fine).cast("int")).drop("_coarse")


def uniform_bucket(u: Column, buckets: int = UNIFORM_BUCKETS) -> Column:
    """Bucket of a value uniform on (0, 1)."""
    return F.least(F.floor(u * buckets), F.lit(buckets - 1)).cast("int")


def rank_by_key(df: DataFrame, key: str, tiebreak: list[str], name: str = "rank",
                buckets: int = DEFAULT_BUCKETS, accuracy: int = 10000) -> DataFrame:
    """Adds ``name`` = global 1-based rank by (key, *tiebreak) for any numeric key.

    Bucket boundaries are approximate quantiles of the key (one small
    aggregate row, broadcast); the rank itself is exact.
    """
    probs = [i / buckets for i in range(1, buckets)]
    # One row holding the bucket boundaries.
    bounds = df.agg(F.percentile_approx(key, probs, accuracy).alias("_bounds"))
    with_bounds = with_bound_bucket(df.crossJoin(F.broadcast(bounds)), "_bounds", F.col(key), len(probs), "_kb")
    ranked = rank_by_buckets(with_bounds, F.col("_kb"), [F.col(key), *[F.col(c) for c in tiebreak]], name)
    return ranked.drop("_bounds", "_kb")


def rank_by_key_within(df: DataFrame, partition: list[str], key: str, tiebreak: list[str], name: str = "rank",
                       buckets: int = DEFAULT_BUCKETS, accuracy: int = 10000) -> DataFrame:
    """Like :func:`rank_by_key`, ranking separately within each ``partition`` group."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*partition).agg(F.percentile_approx(F.col(key).cast("double"), probs, accuracy).alias("_bounds"))
    # One row of boundaries per group; ``partition`` must have few groups (experiments, splits), and the
    # broadcast keeps a group holding most rows from being shuffled into one task by a join on its key.
    with_bounds = with_bound_bucket(df.join(F.broadcast(bounds), partition), "_bounds", F.col(key), len(probs), "_kb")
    ranked = rank_by_buckets(with_bounds, F.col("_kb"), [F.col(key), *[F.col(c) for c in tiebreak]], name, partition)
    return ranked.drop("_bounds", "_kb")
