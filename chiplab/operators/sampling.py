"""Choosing, encoding, weighting and ordering training rows.

Class tables (counts, priors, weights, the label dictionary) have one row per
class, so joining them back to rows is a broadcast of a table whose size is
the number of classes, never the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chiplab.functions.hashing import uniform
from chiplab.operators.ranking import rank_by_buckets, rank_by_key, uniform_bucket

# Seed of the weighted draw of training rows.
DRAW_SEED = 4818
# The first training epoch passes this epoch number to the curriculum.
FIRST_CURRICULUM_EPOCH = 2

# What tells rows of the split chip table apart when random numbers are drawn for them.
ROW_KEYS = ("file_path", "label", "copy")


def label_counts(table: DataFrame, label: str = "label") -> DataFrame:
    return table.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))


def top_classes(table: DataFrame, n: int | None = 3, label: str = "label") -> DataFrame:
    """The n labels with most rows, rank 1 = most; ties to the smaller label (binary order)."""
    counts = label_counts(table, label)
    order = [F.col("n_rows").desc(), F.col(label)]
    if n is not None:
        counts = counts.orderBy(*order).limit(n)
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(F.col(label).alias("label"), "rank", F.col("n_rows").cast("bigint"))


def keep_top(table: DataFrame, n: int | None = 3, label: str = "label") -> DataFrame:
    """Rows whose label is among the top n (all rows when n is None)."""
    if n is None:
        return table
    top = top_classes(table, n, label).select(F.col("label").alias(label))
    return table.join(F.broadcast(top), label, "left_semi")


# Above the smallest positive double by so much that dividing a random number's logarithm by it stays finite.
LEAST_WEIGHT = 1e-300


def split_label_counts(table: DataFrame, n: int | None = 3) -> DataFrame:
    kept = keep_top(table, n)
    return (kept.groupBy("split", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def class_priors(train_rows: DataFrame, label: str = "label") -> DataFrame:
    """Count and share of each class among the given rows."""
    counts = label_counts(train_rows, label)
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(F.col(label).alias("label"), F.col("n_rows").cast("bigint"),
                         (F.col("n_rows") / total).cast("double").alias("share"))


def curriculum_weights(priors: DataFrame, epoch) -> DataFrame:
    """Softmax over classes of s = 1 / (p e) + p: rare classes weigh most early on.

    The maximum is subtracted before exp, so a very rare class cannot overflow. Beside one, the others keep LEAST_WEIGHT, so
    that draws still rank their rows.
    """
    e = F.lit(epoch) if not isinstance(epoch, Column) else epoch
    s = F.lit(1.0) / (F.col("share") * e) + F.col("share")
    every = Window.partitionBy(F.lit(0))
    scored = priors.withColumn("_s", s).withColumn("_z", F.exp(F.col("_s") - F.max("_s").over(every)))
    return scored.select("label", e.cast("int").alias("epoch"), "share",
                         F.greatest(F.col("_z") / F.sum("_z").over(every), F.lit(LEAST_WEIGHT)).alias("weight"))


def label_dictionary(table: DataFrame, label: str = "label") -> DataFrame:
    """Sorted distinct labels numbered from 0; one numbering for every split."""
    distinct = table.select(F.col(label).alias("label")).distinct()
    return distinct.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_id"))


def encode_by_class_names(rows: DataFrame, class_names: list[str], label: str = "label") -> DataFrame:
    """Rows whose label is one of ``class_names``, with label_id = its 0-based position."""
    names = F.array(*[F.lit(c) for c in class_names])
    return (rows.where(F.col(label).isin(class_names))
            .withColumn("label_id", (F.array_position(names, F.col(label)) - 1).cast("int")))


def number_copies(rows: DataFrame) -> DataFrame:
    """Rows with ``copy``: 1, 2, ... among those of the same chip and label, which repeat surveys of a polygon give.

    Random numbers are drawn for (chip, label, copy), so copies are drawn, shuffled and flipped independently.
    """
    same = Window.partitionBy("file_path", "label").orderBy("file_path")
    return rows.withColumn("copy", F.row_number().over(same))


def weighted_keys(rows: DataFrame, seed, epoch, weight: str = "weight", keys=ROW_KEYS) -> DataFrame:
    """Efraimidis-Spirakis keys: ascending -ln(u) / w is a draw without replacement with
    probability proportional to w (Efraimidis and Spirakis, 2006)."""
    u = uniform(seed, F.lit(epoch), *[F.col(k) for k in keys])
    return rows.withColumn("_key", -F.log(u) / F.col(weight))


def draw_ranks(rows: DataFrame, seed, epoch, weight: str = "weight", name: str = "draw_rank",
               keys=ROW_KEYS) -> DataFrame:
    """A weighted random permutation 1..n of all rows, reproducible for (seed, epoch)."""
    keyed = weighted_keys(rows, seed, epoch, weight, keys)
    tiebreak = [c for c in rows.columns if c != weight]
    return rank_by_key(keyed, "_key", tiebreak, name).drop("_key")


def weighted_draw(rows: DataFrame, n: int, seed: int = DRAW_SEED, epoch: int = 0, weight: str = "weight",
                  keys=ROW_KEYS) -> DataFrame:
    """min(n, rows) rows drawn without replacement with probability proportional to weight.

    Every row gets its exact rank from its key's bucket, however many are drawn.
    """
    keyed = weighted_keys(rows, seed, epoch, weight, keys)
    ranked = rank_by_key(keyed, "_key", [c for c in rows.columns if c != weight], "draw_order")
    return ranked.where(F.col("draw_order") <= n).drop("_key")


def assign_batches(rows: DataFrame, batch_size: int, seed, epoch, keys=ROW_KEYS) -> DataFrame:
    """Shuffle reproducibly and cut into batches of ``batch_size``; the last may be short.

    The shuffle key is a hash of (seed, epoch, row), so it is independent of
    input order and partitioning.
    """
    u = uniform(seed, F.lit(epoch), *[F.col(k) for k in keys])
    keyed = rows.withColumn("_u", u)
    order = [F.col("_u"), *[F.col(c) for c in rows.columns]]
    ranked = rank_by_buckets(keyed, uniform_bucket(F.col("_u")), order, "_pos")
    return ranked.withColumn("batch_id", F.floor((F.col("_pos") - 1) / F.lit(batch_size)).cast("bigint")).drop("_u", "_pos")
