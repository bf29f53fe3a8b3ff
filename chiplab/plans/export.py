"""The finished data set for training outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.functions import pixels
from chiplab.operators import sampling
from chiplab.plans import common, raster
from chiplab.session import new_output_dir, shared_dir
from chiplab.sources import store
from chiplab.sources.tables import Tables

# Chip tables stored in this process, by application, shared folder, table folder and state of the listed files.
_chips: dict = {}


def stored_chips(t: Tables) -> DataFrame:
    """The chip table of a folder, decoded and stored once while its files are unchanged."""
    key = t.spark.sparkContext.applicationId, shared_dir(t.spark), t.folder, t.signature(("chip_files",))
    if key not in _chips:
        _chips[key] = raster.chip_ingest(t.spark, t.folder)
    return _chips[key]


def training_export(spark: SparkSession, folder: str, target: str = "dom_overstory", keep_top: int | None = 3,
                    out_path: str | None = None) -> DataFrame:
    """Every labelled chip's image, label and split, for the ``keep_top`` most frequent labels (all if None).

    ``image`` holds each pixel byte divided by 255 by band, row and column; ``label_id`` numbers the kept labels in binary
    order, alike in every split. Below ``out_path``, ``images`` is stored by split, ``labels`` is the dictionary, and
    ``rejected`` lists labelled files that failed ingest, which have no image. Repeat surveys stay separate rows.
    """
    t = Tables(spark, folder)
    kept = sampling.keep_top(common.partition_table(t, target), keep_top)
    dictionary = common.materialize(sampling.label_dictionary(kept))
    rows = kept.join(dictionary, "label").select("file_path", "split", "label", "label_id")
    chips = stored_chips(t).withColumnRenamed("path", "file_path")
    out = out_path or new_output_dir(spark, "training_export")
    store.write_version(dictionary, f"{out}/labels")
    store.write_version(rows.join(chips.select("file_path"), "file_path", "left_anti"), f"{out}/rejected")
    images = rows.join(chips.select("file_path", "pixels"), "file_path").withColumn(
        "image", pixels.image_values(F.col("pixels"))).drop("pixels")
    version = store.write_version(images, f"{out}/images", partition_by=["split"])
    return spark.read.parquet(version).select("file_path", "split", "label", "label_id", "image")
