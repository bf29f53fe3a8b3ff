"""Jobs over chip files: ingest with quarantine, masks, bands, normalization, layout, flips, features, mosaics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.functions.pixels import CHIP_SHAPE
from chiplab.operators import raster
from chiplab.plans import common
from chiplab.session import new_output_dir
from chiplab.sources import store
from chiplab.sources.tables import Tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over hex text of the file bytes.

_NPY_CTE = r"""
hexed AS (SELECT path, hex(content) AS h, octet_length(content) AS len FROM chip_files),
npy AS (
  SELECT path, h, len,
    substr(h, 1, 12) = '934E554D5059' AND substr(h, 13, 2) IN ('01', '02', '03') AS magic_ok,
    CASE WHEN substr(h, 13, 2) = '01'
         THEN ('0x' || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT
         ELSE ('0x' || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT END AS hlen,
    CASE WHEN substr(h, 13, 2) = '01' THEN 10 ELSE 12 END AS hstart
  FROM hexed WHERE len >= 12),
npy2 AS (
  SELECT path, h, len, magic_ok, hlen, hstart,
         decode(unhex(substr(h, 2 * hstart + 1, 2 * hlen))) AS header FROM npy WHERE magic_ok),
valid AS (
  SELECT path, unhex(substr(h, 2 * (hstart + hlen) + 1, 8192)) AS pixels
  FROM npy2
  WHERE regexp_matches(header, '''descr''\s*:\s*''[|<>=]?u1''')
    AND regexp_matches(header, '''fortran_order''\s*:\s*False')
    AND regexp_matches(header, '''shape''\s*:\s*\(\s*4\s*,\s*32\s*,\s*32\s*,?\s*\)')
    AND len = hstart + hlen + 4096)"""

EMPTY_CHIPS_SQL = "WITH" + _NPY_CTE + """
SELECT path, 1.0 AS masked_share FROM valid WHERE hex(pixels) = repeat('00', 4096)"""

CHIP_INGEST_CTE = _NPY_CTE + r""",
named AS (SELECT path, regexp_replace(path, '^.*/', '') AS base FROM chip_files),
parsed AS (
  SELECT path, regexp_extract(base, '^(([^_/]+_){5}[0-9]{4}[^_/]*)_[0-9]+_oid[0-9]+\.npy$', 1) AS scene_id,
         TRY_CAST(regexp_extract(base, '_oid([0-9]+)\.npy$', 1) AS BIGINT) AS oid,
         TRY_CAST(regexp_extract(base, '_([0-9]+)_oid[0-9]+\.npy$', 1) AS BIGINT) AS cid,
         CAST(substr(split_part(base, '_', 6), 1, 4) AS INTEGER) AS year
  FROM named WHERE regexp_matches(base, '^([^_/]+_){5}[0-9]{4}[^_/]*_[0-9]+_oid[0-9]+\.npy$')),
ingested AS (
  SELECT p.path, p.scene_id, p.oid, p.cid, p.year, v.pixels, hex(v.pixels) = repeat('00', 4096) AS all_masked
  FROM parsed p JOIN valid v USING (path) WHERE p.oid IS NOT NULL AND p.cid IS NOT NULL)"""

CHIP_INGEST_SQL = "WITH" + CHIP_INGEST_CTE + "\nSELECT * FROM ingested"

SELECT_BANDS_SQL = "WITH" + CHIP_INGEST_CTE + """
SELECT path, 3 AS n_bands, unhex(substr(hex(pixels), 1, 6144)) AS pixels FROM ingested"""

# ---------------------------------------------------------------------------
# Jobs


def chips(t: Tables, shape=CHIP_SHAPE) -> DataFrame:
    return raster.good_chips(raster.checked(t.chip_files, shape))


def chip_ingest(spark: SparkSession, folder: str, out_path: str | None = None, shape=CHIP_SHAPE,
                files_glob: str | None = None) -> DataFrame:
    """Load raw chip files into a validated chip table; failing files are quarantined beside the chips.

    The files come from the table ``chip_files`` of ``folder`` or, given ``files_glob``, are those files themselves.

    Contents are read once: one committed version under ``chips`` holds both, in folders by rejection reason and year,
    so that reading the chips skips the quarantine's folders.
    """
    listed = Tables(spark, folder).chip_files if files_glob is None else spark.read.format("binaryFile").load(files_glob)
    files = raster.checked(listed, shape)
    out = out_path or new_output_dir(spark, "chip_ingest")
    version = store.write_version(files, f"{out}/chips", partition_by=["reason", "year"])
    return raster.good_chips(spark.read.schema(files.schema).parquet(version))


def chip_quarantine(spark: SparkSession, folder: str, shape=CHIP_SHAPE) -> DataFrame:
    """(path, reason) of every chip file that fails ingest."""
    return raster.quarantine(raster.checked(Tables(spark, folder).chip_files, shape))


def empty_chips(spark: SparkSession, folder: str, shape=CHIP_SHAPE) -> DataFrame:
    """Valid chip files whose pixels are all masked."""
    return raster.empty_chips(Tables(spark, folder).chip_files, shape)


def select_bands(spark: SparkSession, folder: str, bands=("R", "G", "B")) -> DataFrame:
    """The named bands of every good chip, in the requested order."""
    return raster.select_bands(chips(Tables(spark, folder)), bands)


def normalize_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Chip bytes as floating values in [0, 1]."""
    return raster.normalize(chips(Tables(spark, folder)))


def relayout_band_last(spark: SparkSession, folder: str) -> DataFrame:
    """Chip bytes reordered band-last, and restored band-first."""
    return raster.relayout(chips(Tables(spark, folder)))


def flip_augment(spark: SparkSession, folder: str, experiment: str | None = None, epoch: int = 2,
                 p_h: float | None = None, p_v: float | None = None, seed: int | None = None) -> DataFrame:
    """Random horizontal and vertical mirroring of chips, reproducible per (path, epoch, axis).

    Probabilities and seed default to the experiment's configuration.
    """
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    p_h = config.get("horizontal_flip_p") if p_h is None else p_h
    p_v = config.get("vertical_flip_p") if p_v is None else p_v
    seed = config["seed"] if seed is None else seed
    return raster.flip_augment(chips(t), p_h, p_v, seed, epoch)


def chip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-band mean brightness of every good chip."""
    return raster.features(chips(Tables(spark, folder)))


def chip_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Chips of one polygon cell from several years merged, later unmasked pixels winning."""
    return raster.mosaic(chips(Tables(spark, folder)))
