"""Chip file names: building and parsing ``<scene>_<cid>_oid<objectid>.npy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A chip's base name: six scene tokens without '_' (the sixth starts with the
# acquisition date), the grid-cell id, then "oid" and the polygon id.
CHIP_NAME_PATTERN = r"^(([^_/]+)_([^_/]+)_([^_/]+)_([^_/]+)_([^_/]+)_([0-9]{4}[^_/]*))_([0-9]+)_oid([0-9]+)\.npy$"


def base_name(path: Column) -> Column:
    """Text after the last '/'; folder names never influence parsing."""
    return F.substring_index(path, "/", -1)


def _group(path: Column, idx: int) -> Column:
    return F.regexp_extract(base_name(path), CHIP_NAME_PATTERN, idx)


def _matches(path: Column) -> Column:
    return base_name(path).rlike(CHIP_NAME_PATTERN)


def parsed_oid(path: Column) -> Column:
    return F.when(_matches(path), _group(path, 9).try_cast("bigint"))


def parsed_cid(path: Column) -> Column:
    return F.when(_matches(path), _group(path, 8).try_cast("bigint"))


def parsed_year(path: Column) -> Column:
    return F.when(_matches(path), F.substring(_group(path, 7), 1, 4).cast("int"))


def parsed_scene(path: Column) -> Column:
    return F.when(_matches(path), _group(path, 1))


def chip_name(scene_id: Column, cid: Column, objectid: Column) -> Column:
    """``<scene_id>_<cid>_oid<objectid>``, decimal without padding."""
    return F.concat(scene_id, F.lit("_"), cid.cast("string"), F.lit("_oid"), objectid.cast("string"))
