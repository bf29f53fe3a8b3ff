"""Chip tables: ingesting raw chip files and per-chip pixel operations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chiplab.functions import names, pixels
from chiplab.functions.hashing import uniform

CHIP_COLUMNS = ["path", "scene_id", "oid", "cid", "year", "pixels", "all_masked"]


def validated(chip_files: DataFrame, shape=pixels.CHIP_SHAPE) -> DataFrame:
    """Every listed file with parsed name fields, its data bytes and a rejection reason (null = good).

    Reasons, first failing check wins: bad_name, not_npy, bad_header (dtype,
    memory order or shape), bad_length (truncated or trailing bytes).
    """
    path, content = F.col("path"), F.col("content")
    f = pixels.npy_fields(content, shape)
    oid, cid = names.parsed_oid(path), names.parsed_cid(path)
    reason = (F.when(oid.isNull() | cid.isNull(), F.lit("bad_name"))
              .when(~f["magic_ok"], F.lit("not_npy"))
              .when(~f["header_ok"], F.lit("bad_header"))
              .when(~f["length_ok"], F.lit("bad_length")))
    return chip_files.select(
        path, names.parsed_scene(path).alias("scene_id"), oid.alias("oid"), cid.alias("cid"),
        names.parsed_year(path).alias("year"), f["data"].alias("pixels"), reason.alias("reason"),
        (f["magic_ok"] & f["header_ok"] & f["length_ok"]).alias("content_ok"))


def checked(chip_files: DataFrame, shape=pixels.CHIP_SHAPE) -> DataFrame:
    """Every listed file in one pass: the chip columns and ``reason``. Rejected files (reason set) have null pixels."""
    v = validated(chip_files, shape)
    v = v.withColumn("pixels", F.when(F.col("reason").isNull(), F.col("pixels")))
    masked = pixels.all_masked(F.col("pixels"), int(np.prod(shape)))
    return v.withColumn("all_masked", masked).select(*CHIP_COLUMNS, "reason")


def good_chips(files: DataFrame) -> DataFrame:
    """The chips among checked files."""
    return files.where(F.col("reason").isNull()).select(*CHIP_COLUMNS)


def quarantine(files: DataFrame) -> DataFrame:
    """(path, reason) of the rejected ones among checked files."""
    return files.where(F.col("reason").isNotNull()).select("path", "reason")


def empty_chips(chip_files: DataFrame, shape=pixels.CHIP_SHAPE) -> DataFrame:
    """Files with valid chip contents whose every byte is 0 (names are not checked)."""
    f = pixels.npy_fields(F.col("content"), shape)
    ok = f["magic_ok"] & f["header_ok"] & f["length_ok"]
    n_bytes = int(np.prod(shape))
    return (chip_files.where(ok & pixels.all_masked(f["data"], n_bytes))
            .select("path", F.lit(1.0).alias("masked_share")))


def select_bands(chips: DataFrame, bands=("R", "G", "B"), shape=pixels.CHIP_SHAPE) -> DataFrame:
    return chips.select("path", F.lit(len(bands)).alias("n_bands"),
                        pixels.select_bands(F.col("pixels"), list(bands), shape).alias("pixels"))


def normalize(chips: DataFrame) -> DataFrame:
    return chips.select("path", pixels.normalize_bytes(F.col("pixels")).alias("values"))


def relayout(chips: DataFrame, shape=pixels.CHIP_SHAPE) -> DataFrame:
    band_last = pixels.band_last_udf(shape)(F.col("pixels"))
    return (chips.select("path", band_last.alias("band_last"))
            .withColumn("restored", pixels.band_first_udf(shape)(F.col("band_last"))))


def flip_flags(key: Column, p_h, p_v, seed, epoch) -> tuple[Column, Column]:
    """Independent flip decisions per (key, epoch, axis); a null probability never flips."""
    def decide(p, axis):
        if p is None:
            return F.lit(False)
        return uniform(seed, F.lit(epoch), F.lit(axis), key) < F.lit(float(p))
    return decide(p_h, "h"), decide(p_v, "v")


def flip_augment(chips: DataFrame, p_h, p_v, seed, epoch, shape=pixels.CHIP_SHAPE) -> DataFrame:
    hflip, vflip = flip_flags(F.col("path"), p_h, p_v, seed, epoch)
    flagged = chips.select("path", "pixels", hflip.alias("hflip"), vflip.alias("vflip"))
    flipped = pixels.flip_udf(shape)(F.col("pixels"), F.col("hflip"), F.col("vflip"))
    return flagged.select("path", "hflip", "vflip", flipped.alias("pixels"))


def features(chips: DataFrame, shape=pixels.CHIP_SHAPE, keep=("path",)) -> DataFrame:
    """Per chip, the mean of byte / 255 of each band: a fixed-length vector for the linear head (null without pixels)."""
    return chips.select(*keep, pixels.band_means_udf(shape)(F.col("pixels")).alias("features"))


# Partial mosaics one merge step combines at most; a cell's partials are merged
# in rounds of this many, so no task holds more than this many chips of a cell.
MERGE_FANIN = 64

MOSAIC_PARTIAL_SCHEMA = T.StructType([
    T.StructField("oid", T.LongType()), T.StructField("cid", T.LongType()),
    T.StructField("part", T.LongType()), T.StructField("n_layers", T.LongType()),
    T.StructField("latest_year", T.IntegerType()), T.StructField("pixels", T.BinaryType())])


def _merge_sorted_runs(batches):
    """For ``mapInPandas`` over rows sorted by (oid, cid, layer priority): one partial
    mosaic per run of equal (oid, cid), filling each still-masked byte from the next layer."""
    key, acc, n, latest, part = None, None, 0, None, None
    out = []

    def flush():
        out.append((key[0], key[1], part, n, latest, acc.tobytes()))

    for layers, oids, cids, years, pids in (part for pdf in batches for part in pixels.parts(
            *(pdf[c] for c in ("pixels", "oid", "cid", "year", "_part")))):
        for oid, cid, year, layer, pid in zip(oids, cids, years, layers, pids):
            if key != (oid, cid):
                if key is not None:
                    flush()
                key, acc, n, latest, part = (oid, cid), np.frombuffer(layer, dtype=np.uint8).copy(), 1, year, pid
                continue
            hole = acc == 0
            if hole.any():
                acc[hole] = np.frombuffer(layer, dtype=np.uint8)[hole]
            n, latest = n + 1, max(latest, year)
        if out:
            yield pd.DataFrame(out, columns=MOSAIC_PARTIAL_SCHEMA.fieldNames())
            out = []
    if key is not None:
        flush()
        yield pd.DataFrame(out, columns=MOSAIC_PARTIAL_SCHEMA.fieldNames())


def mosaic(chips: DataFrame, partitions: int | None = None) -> DataFrame:
    """Layers of one (oid, cid) combined: per byte, the latest-year non-zero value.

    Within a year the larger path wins. Rows are range-partitioned and sorted
    by (oid, cid, year desc, path desc), so a cell with very many layers spans
    several partitions, each holding a contiguous run of its priority order.
    Each partition merges its runs into one partial per cell, streaming
    (``mapInPandas``), and partials are then merged in partition order, at most
    ``MERGE_FANIN`` at a time. The merge (first non-zero byte in priority order)
    is associative, so the result is exact however the partitions fall.
    """
    spark = chips.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("oid"), F.col("cid"), F.col("year").desc(), F.col("path").desc()]
    sorted_rows = (chips.select("oid", "cid", "year", "path", "pixels")
                   .repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id().cast("bigint")))
    partials = sorted_rows.mapInPandas(_merge_sorted_runs, MOSAIC_PARTIAL_SCHEMA)
    keys = [F.col("oid"), F.col("cid")]
    span = n
    while True:
        span = -(-span // MERGE_FANIN)
        group = keys if span <= 1 else [*keys, F.floor(F.col("part") / MERGE_FANIN).alias("_chunk")]
        merged = partials.groupBy(*group).agg(
            F.min("part").alias("part"), F.sum("n_layers").cast("bigint").alias("n_layers"),
            F.max("latest_year").cast("int").alias("latest_year"),
            F.transform(F.sort_array(F.collect_list(F.struct("part", "pixels"))), lambda s: s["pixels"]).alias("_layers"))
        merged = merged.select("oid", "cid", "part", "n_layers", "latest_year",
                               pixels.first_unmasked(F.col("_layers")).alias("pixels"))
        if span <= 1:
            return merged.select("oid", "cid", "pixels", "n_layers", "latest_year")
        partials = merged.withColumn("part", F.floor(F.col("part") / MERGE_FANIN).cast("bigint"))
