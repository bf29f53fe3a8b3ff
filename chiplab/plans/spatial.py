"""Jobs that plan the chip export from polygons and the scene catalog, and polygon GeoJSON I/O."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chiplab.operators import spatial
from chiplab.plans import common
from chiplab.session import new_output_dir
from chiplab.sources import geojson, store
from chiplab.sources.tables import Tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SCENES_IN_PERIOD_SQL = """
SELECT * FROM scenes WHERE acquired >= DATE '2019-01-01' AND acquired < DATE '2022-01-01'"""

SCENE_BAND_CHECK_SQL = """
SELECT scene_id, acquired, list_filter(['R', 'G', 'B', 'N'], lambda b: NOT list_contains(bands, b)) AS missing
FROM scenes WHERE acquired >= DATE '2019-01-01' AND acquired < DATE '2022-01-01'
  AND len(list_filter(['R', 'G', 'B', 'N'], lambda b: NOT list_contains(bands, b))) > 0"""

SCENE_GRID_CELLS_SQL = """
WITH s AS (
  SELECT scene_id, xmin, ymax, CAST(ceil((xmax - xmin) / 153.6) AS INTEGER) AS n_cols,
         CAST(ceil((ymax - ymin) / 153.6) AS INTEGER) AS n_rows
  FROM scenes WHERE acquired >= DATE '2019-01-01' AND acquired < DATE '2022-01-01'),
r AS (SELECT *, unnest(range(n_rows)) AS row FROM s),
c AS (SELECT *, unnest(range(n_cols)) AS col FROM r)
SELECT scene_id, CAST(row * n_cols + col AS BIGINT) AS cid, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col,
       xmin + col * 153.6 AS xmin, ymax - (row + 1) * 153.6 AS ymin,
       xmin + (col + 1) * 153.6 AS xmax, ymax - row * 153.6 AS ymax
FROM c"""

# ---------------------------------------------------------------------------
# Jobs

DRAW_PROPERTIES = T.StructType([
    T.StructField("objectid", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("huc12", T.StringType()), T.StructField("area_acres", T.DoubleType())])


def draw_features_roundtrip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write polygons as GeoJSON features to a new folder and read them back with a declared schema."""
    t = Tables(spark, folder)
    out = out_path or new_output_dir(spark, "draw_features")
    geojson.write_features(t.draws.select("objectid", "k", "huc12", "area_acres", "geometry"), out)
    return geojson.read_features(spark, out, DRAW_PROPERTIES)


def reproject_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Polygon vertices projected from longitude/latitude to UTM zone 13N metres."""
    return spatial.project_draws(Tables(spark, folder).draws)


def scenes_in_period(spark: SparkSession, folder: str, start=spatial.PERIOD_START, end=spatial.PERIOD_END) -> DataFrame:
    """Scenes acquired in the imagery period (start inclusive, end exclusive)."""
    return spatial.scenes_in_period(Tables(spark, folder).scenes, start, end)


def scene_band_check(spark: SparkSession, folder: str, required=spatial.REQUIRED_BANDS) -> DataFrame:
    """In-period scenes lacking a band that chips need."""
    return spatial.scene_band_check(spatial.scenes_in_period(Tables(spark, folder).scenes), required)


def scene_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 153.6 m chip cells covering each in-period scene."""
    return spatial.scene_grid_cells(spatial.scenes_in_period(Tables(spark, folder).scenes))


def _shapes_and_scenes(t: Tables):
    shapes = spatial.polygon_shapes(spatial.project_draws(t.draws))
    return common.materialize(shapes), spatial.scenes_in_period(t.scenes)


def first_scene_per_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Per polygon, the first in-period scene (by id) whose footprint it meets."""
    shapes, scenes = _shapes_and_scenes(Tables(spark, folder))
    return spatial.first_scene(shapes, scenes)


def _cells(t: Tables):
    shapes, scenes = _shapes_and_scenes(t)
    first = common.materialize(spatial.first_scene(shapes, scenes))
    return spatial.draw_cells(shapes, first, scenes), first


def draw_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of each polygon's first scene that the polygon itself meets."""
    cells, _ = _cells(Tables(spark, folder))
    return cells


def manifest(t: Tables) -> DataFrame:
    cells, first = _cells(t)
    return spatial.chip_manifest(cells, first)


def chip_manifest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Plan the export: one named, bounded cell per chip; stores the manifest table."""
    path = out_path or common.table_path(spark, "chip_manifest")
    version = store.write_version(manifest(Tables(spark, folder)), path)
    return spark.read.parquet(version)


def chip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells to export per polygon, plus a total row with the number of polygons."""
    return spatial.chip_counts(manifest(Tables(spark, folder)))
