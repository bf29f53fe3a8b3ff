"""Running totals along a score order within a few large groups.

Curves need, per class, totals over all rows at or above each score. A
window ordered within a class would run each class in one task; here rows are
spread over score buckets, bucket totals are accumulated on a small table,
and each bucket adds its offset. Bucket boundaries are approximate quantiles
of each group's scores, so scores crowded near 0 or 1 still spread evenly. The value of the next row (needed for the
second differences of ROC thinning) is found inside the bucket, or else from
the next non-empty bucket's first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chiplab.operators.ranking import with_bound_bucket

SCORE_BUCKETS = 1024


def descending_totals(df: DataFrame, group: list[str], score: str, counts: list[str],
                      buckets: int = SCORE_BUCKETS) -> DataFrame:
    """``df`` has one row per (group, score) with count columns.

    Adds ``cum_<c>`` (sum of c over rows with a score >= this one), ``next_<c>``
    (c at the next lower score, null at the last), ``is_first`` and ``is_last``.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group).agg(F.percentile_approx(F.col(score).cast("double"), probs, 10000).alias("_bounds"))
    # One row of boundaries per group (experiment and class: bounded by the configured classes, not by the
    # data), broadcast so a group holding most rows is never shuffled into one task by a join on its key.
    with_b = with_bound_bucket(df.join(F.broadcast(bounds), group), "_bounds", F.col(score), len(probs), "_b")
    with_b = with_b.drop("_bounds")
    per_bucket = with_b.groupBy(*group, "_b").agg(
        *[F.sum(c).alias(f"_bs_{c}") for c in counts],
        F.max_by(F.struct(*[F.col(c).alias(c) for c in counts]), F.col(score)).alias("_top"))
    order = Window.partitionBy(*group).orderBy(F.col("_b").desc())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.select(
        *group, "_b",
        *[(F.sum(f"_bs_{c}").over(upto) - F.col(f"_bs_{c}")).alias(f"_off_{c}") for c in counts],
        F.lead("_top").over(order).alias("_next_top"),
        F.lag("_b").over(order).isNull().alias("_top_bucket"))
    inside = Window.partitionBy(*group, "_b").orderBy(F.col(score).desc())
    inside_upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    out = with_b.join(per_bucket, [*group, "_b"])
    nxt = F.lead(F.struct(*[F.col(c).alias(c) for c in counts])).over(inside)
    out = out.withColumn("_nxt", F.coalesce(nxt, F.col("_next_top")))
    out = out.withColumn("is_first", F.col("_top_bucket") & (F.row_number().over(inside) == 1))
    out = out.withColumn("is_last", F.col("_nxt").isNull())
    for c in counts:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(inside_upto))
        out = out.withColumn(f"next_{c}", F.col(f"_nxt.{c}"))
    return out.drop("_b", "_nxt", "_next_top", "_top_bucket", *[f"_off_{c}" for c in counts])


def ascending_running_mean(df: DataFrame, group: list[str], order: str, value_cols: list[str],
                           span: int = 4096) -> DataFrame:
    """Running mean of each value column over rows 0..this one, ordered by an integer
    ``order`` column, computed per block of ``span`` consecutive order values."""
    block = F.floor(F.col(order) / span).cast("bigint")
    with_b = df.withColumn("_blk", block)
    per_block = with_b.groupBy(*group, "_blk").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{c}") for c in value_cols])
    w = Window.partitionBy(*group).orderBy("_blk")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        *group, "_blk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0.0)).alias(f"_os_{c}") for c in value_cols])
    inside = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = with_b.join(per_block, [*group, "_blk"])
    n = F.col("_on") + F.count(F.lit(1)).over(inside)
    for c in value_cols:
        out = out.withColumn(f"running_{c}", (F.col(f"_os_{c}") + F.sum(c).over(inside)) / n)
    return out.drop("_blk", "_on", *[f"_os_{c}" for c in value_cols])
