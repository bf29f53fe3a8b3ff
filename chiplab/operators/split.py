"""Exact stratified train/test/val split of (polygon, stratum, year) units.

A unit is a polygon's chips from one year, so a polygon-year never straddles
two splits. Strata are (k, year) pairs. Quotas are exact (largest-remainder
allocation, integer arithmetic) and the choice inside a stratum is by a
reproducible hash of the unit, so the split does not depend on file order or
partitioning.

Ranking inside a stratum does not put a whole stratum in one task: units are
bucketed by their hash value, bucket sizes are totalled per stratum, and each
unit's rank is its bucket's offset plus its row number inside the bucket.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chiplab.functions.hashing import uniform
from chiplab.operators.ranking import rank_by_buckets, uniform_bucket

DEFAULT_EXCLUDED = (1, 6, 7)
UNIT_KEYS = ("oid", "k", "date")
# Seeds and fractions of the two calls: 40% train from all units, then test
# and val halves of the rest.
FIRST_CALL = (47, Fraction(3, 5))
SECOND_CALL = (331, Fraction(1, 2))
RANK_BUCKETS = 1024


def _ceil_fraction(n: Column, fraction: Fraction) -> Column:
    """ceil(fraction * n) in exact integer arithmetic."""
    num, den = fraction.numerator, fraction.denominator
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def unit_table(labelled: DataFrame) -> DataFrame:
    """Distinct (oid, k, date) units with the smallest file_path of their rows.

    Rows with a null stratum are not units.
    """
    return (labelled.where(F.col("k").isNotNull())
            .groupBy(*UNIT_KEYS).agg(F.min("file_path").alias("first_path")))


def number_strata(units: DataFrame) -> DataFrame:
    """Units with their stratum number: strata (k, date) are numbered 1, 2, ...
    in ascending order of their smallest file_path.
    """
    strata = units.groupBy("k", "date").agg(F.min("first_path").alias("_first"))
    # The strata table holds one row per (k, year): a handful of rows.
    numbered = strata.select("k", "date", F.row_number().over(
        Window.orderBy("_first", "k", "date")).cast("int").alias("group"))
    return units.join(F.broadcast(numbered), ["k", "date"]).select("oid", "k", "date", "group")


def allocate(sizes: dict[int, int], fraction: Fraction) -> dict[int, int]:
    """Places of the first part of one exact stratified two-way split, per stratum.

    Of N units the second part gets ceil(fraction N) and the first the rest M; a
    stratum of n gets floor(n M / N) and the leftover places go one each to the
    largest (n M) mod N, ties to the smaller stratum. Integer arithmetic only.
    """
    total = sum(sizes.values())
    if total == 0:
        return {g: 0 for g in sizes}
    num, den = fraction.numerator, fraction.denominator
    first = total - (num * total + den - 1) // den
    base = {g: n * first // total for g, n in sizes.items()}
    left = first - sum(base.values())
    by_rem = sorted(sizes, key=lambda g: (-((sizes[g] * first) % total), g))
    for g in by_rem[:left]:
        base[g] += 1
    return base


def split_quotas(sizes: dict[int, int], first: Fraction, second: Fraction) -> tuple[dict, dict]:
    """Quotas of both calls: the second call splits what the first did not take."""
    q1 = allocate(sizes, first)
    q2 = allocate({g: n - q1[g] for g, n in sizes.items()}, second)
    return q1, q2


def _lookup(mapping: dict[int, int], key: str) -> Column:
    if not mapping:
        return F.lit(0).cast("bigint")
    pairs = []
    for g, q in sorted(mapping.items()):
        pairs += [F.lit(int(g)), F.lit(int(q)).cast("bigint")]
    return F.element_at(F.create_map(*pairs), F.col(key))


def stratified_split(units: DataFrame, excluded=DEFAULT_EXCLUDED, first=FIRST_CALL, second=SECOND_CALL,
                     buckets: int = RANK_BUCKETS, materialize=lambda df: df) -> DataFrame:
    """Assign each numbered unit to train, test or val (40/30/30 by default).

    ``units`` comes from :func:`number_strata`. Units of excluded groups are
    removed. Quotas come from the stratum sizes (one small row per stratum).
    The first call takes train by a hash with the first seed; the second ranks
    the remaining units by a hash with the second seed and takes test, the rest
    being val. Ranks are exact and computed per (stratum, hash bucket).
    ``materialize`` stores an intermediate that two branches read (for example
    a checkpoint), so the ranking joins do not recompute their input.
    """
    kept = units.where(~F.col("group").isin(list(excluded))) if excluded else units
    keys = [F.col("oid"), F.col("date")]
    kept = materialize(kept.withColumn("_u1", uniform(first[0], *keys)).withColumn("_u2", uniform(second[0], *keys)))
    sizes = {r["group"]: r["n"] for r in kept.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    q1, q2 = split_quotas(sizes, first[1], second[1])
    ranked = rank_by_buckets(kept, uniform_bucket(F.col("_u1"), buckets), [F.col("_u1"), *keys], "_r1", ["group"])
    ranked = materialize(ranked.withColumn("_t1", F.col("_r1") <= _lookup(q1, "group")))
    ranked = rank_by_buckets(ranked, uniform_bucket(F.col("_u2"), buckets), [F.col("_u2"), *keys], "_r2",
                             ["group", "_t1"])
    split = (F.when(F.col("_t1"), F.lit("train"))
             .when(F.col("_r2") <= _lookup(q2, "group"), F.lit("test")).otherwise(F.lit("val")))
    return ranked.select("oid", "k", "date", "group", split.alias("split"))


def partition_rows(labelled: DataFrame, split: DataFrame) -> DataFrame:
    """Labelled chip rows of kept units, each with its unit's group and split."""
    rows = labelled.where(F.col("k").isNotNull())
    return (rows.join(split, list(UNIT_KEYS))
            .select("file_path", "oid", "cid", "date", "k", "group", "split", "draw", "label"))


def strata_summary(units: DataFrame, split: DataFrame, excluded=DEFAULT_EXCLUDED) -> DataFrame:
    """Per stratum: units, whether excluded, and units sent to each split."""
    per_group = units.groupBy("group", "k", "date").agg(F.count(F.lit(1)).alias("n_units"))
    assigned = (split.groupBy("group").agg(
        *[F.count(F.when(F.col("split") == s, 1)).alias(f"n_{s}") for s in ("train", "test", "val")]))
    out = per_group.join(assigned, "group", "left")
    return out.select(
        F.col("group").cast("int"), F.col("k").cast("int"), F.col("date").cast("int"),
        F.col("n_units").cast("bigint"),
        F.col("group").isin(list(excluded)).alias("excluded") if excluded else F.lit(False).alias("excluded"),
        *[F.coalesce(F.col(f"n_{s}"), F.lit(0)).cast("bigint").alias(f"n_{s}") for s in ("train", "test", "val")])
