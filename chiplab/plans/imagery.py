"""Jobs over the pixels of aerial scenes: one mosaic of the region, and the chips that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.operators import imagery, spatial
from chiplab.plans import common
from chiplab.plans.spatial import manifest
from chiplab.session import new_output_dir
from chiplab.sources import store
from chiplab.sources.tables import Tables

PIXEL_SIZE = 4.8  # metres; a chip cell of 153.6 m has 32 x 32 such pixels


def scene_mosaic(spark: SparkSession, folder: str, pixel_size: float = PIXEL_SIZE) -> DataFrame:
    """One seamless image of the region from all in-period scenes, as tiles of 64 x 64 pixels; later scenes win."""
    t = Tables(spark, folder)
    return imagery.scene_mosaic(spatial.scenes_in_period(t.scenes), t.scene_pixels, pixel_size)


def chip_export(spark: SparkSession, folder: str, out_path: str | None = None, pixel_size: float = PIXEL_SIZE) -> DataFrame:
    """Cut every planned cell out of the merged in-period scenes and store the chips, with bounds and CRS, by year.

    Cells whose ground is masked in all scenes give no chip.
    """
    t = Tables(spark, folder)
    planned = common.materialize(manifest(t))
    size = round(spatial.CELL_SIZE / pixel_size)
    chips = imagery.cut_chips(planned, spatial.scenes_in_period(t.scenes), t.scene_pixels, pixel_size, size)
    out = out_path or new_output_dir(spark, "chip_export")
    version = store.write_version(chips.withColumn("year", F.year("acquired")), out, partition_by=["year"])
    return spark.read.parquet(version)
