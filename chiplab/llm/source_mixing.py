"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key with its quality as rate. Within each source the documents in order of their
keys are a weighted random sample without replacement at every length, so a prefix sum of their sizes fills any budget.
A budget above the source's own size takes all of it as complete epochs first and samples only the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.functions.hashing import uniform
from chiplab.llm.running import with_total_before
from chiplab.llm.store import stored
from chiplab.llm.text import slices, utf8, word_starts

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[[9, 10, 11, 12, 13, 32]] = False


def sizes_and_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, quality): words of each text, and the share of letters in it, 0.1 at least."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                sums = lambda flags: np.diff(np.r_[0, np.cumsum(flags[data])][offsets])
                letters, visible = sums(_LETTER), sums(_VISIBLE)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"),
                     pa.array(np.diff(np.searchsorted(word_starts(data, offsets), offsets)), pa.int64()),
                     pa.array(np.maximum(0.1, letters / np.maximum(visible, 1)))],
                    names=["doc_id", "source", "size", "quality"])

    return docs.mapInArrow(run, "doc_id long, source string, size long, quality double")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_number, source_size, target): budgets in proportion to the weights, ``most`` times a source's
    size at most. ``weights`` repeat over the sources in order of code points, null last."""
    everywhere = Window.partitionBy()
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = table.withColumn("source_number", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")))
    table = table.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_number") - 1) % len(weights) + 1),
        "cap": most * F.col("source_size"), "budget": share * F.sum("source_size").over(everywhere)})
    # Caps take effect in order of cap / weight. The level is what a weight of 1 gets once all sources before are
    # capped; the highest level that leaves its own source below the cap is the one that holds.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_number")
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    table = table.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    level = F.coalesce(F.max("level").over(everywhere), F.lit(float("inf")))
    return table.withColumn("target", F.least("cap", level * F.col("weight"))).select(
        "source", "source_number", "source_size", "target")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 1,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, taken, times) of every row: how often the mix takes it, in words and copies.

    The sources share ``share`` times all words by their weights. The document at which a source's budget runs out is
    taken if more than half of it fits. Null and empty texts have size 0; null is a source of its own; repeated rows
    draw side by side; a rerun with the same seed gives the same mix. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(source_col).cast("string").alias("source"))
    sizes = stored(sizes_and_quality(docs), "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "quality", "source_number", "source_size", "target")
    rows = rows.withColumns({"key": -F.log(uniform(seed, F.coalesce("doc_id", F.lit(-1)))) / F.col("quality"),
                             "order_id": F.coalesce("doc_id", F.lit(-1))})
    rows = with_total_before(rows, "source_number", ["key", "order_id", "size"], "size", "before")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    times = epochs + F.when(F.col("before") + F.col("size") / 2 < rest, 1).otherwise(0)
    return rows.withColumn("times", times.cast("int")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
