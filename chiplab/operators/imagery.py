"""Scene pixels: resampling pixel blocks onto other grids, merging overlapping scenes, and cutting chips.

Scenes come as blocks of pixels, counted from their scene's upper-left corner. A target tile is a square of pixels
anywhere on the ground. All grids share one pixel size, so the scene pixel under each centre of a tile's pixels follows
from a single shift in rows and columns. Only the part of a block that a tile needs is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BANDS = 4
BLOCK_PIXELS = 64
# Side of the coarse grid that pairs cells with the scenes they may lie in.
COARSE_CELL = 5000.0

PIECE = T.StructType([T.StructField("scene_id", T.StringType()), *[T.StructField(c, T.IntegerType()) for c in (
    "top", "left", "height", "width")], T.StructField("pixels", T.BinaryType())])


def shift(distance: Column, pixel_size: float) -> Column:
    """The scene row or column under the centre of a tile's first pixel, whose edge lies ``distance`` inside the scene.

    Scene pixels own their upper and left edges.
    """
    return F.floor(distance / pixel_size + 0.5)


def crop(blocks: DataFrame, keys: list[str], size: int) -> DataFrame:
    """(keys, piece) of each block: the part of it that lies in its tile of ``size`` x ``size`` pixels.

    ``blocks``: the tile's keys, scene_id, block_row, block_col, pixels, and the scene's first_row and first_col in the
    tile. Parts without any unmasked pixel are left out.
    """
    rows = blocks.select(*keys, "scene_id", (F.col("first_row") - F.col("block_row") * BLOCK_PIXELS).alias("down"),
                         (F.col("first_col") - F.col("block_col") * BLOCK_PIXELS).alias("right"), "pixels")
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("piece", PIECE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, pieces = [], []
            for k, (scene, down, right, data) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("scene_id", "down", "right", "pixels")))):
                block = np.frombuffer(data, np.uint8).reshape(BANDS, BLOCK_PIXELS, BLOCK_PIXELS)
                part = block[:, max(down, 0):max(down + size, 0), max(right, 0):max(right + size, 0)]
                if part.any():
                    kept.append(k)
                    pieces.append({"scene_id": scene, "top": max(-down, 0), "left": max(-right, 0), "height": part.shape[1],
                                   "width": part.shape[2], "pixels": part.tobytes()})
            piece = pa.array(pieces, pa.struct([("scene_id", pa.string()), *[(c, pa.int32()) for c in (
                "top", "left", "height", "width")], ("pixels", pa.binary())]))
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(kept, pa.int64())) for c in keys], piece],
                                             names=[*keys, "piece"])

    return rows.mapInArrow(run, schema)


def overlay(pieces: list[dict], size: int) -> tuple[np.ndarray, int]:
    """One tile from pieces of several scenes, and how many scenes its unmasked values come from.

    Per pixel and band, the largest scene_id whose value there isn't 0 wins.
    """
    out = np.zeros((BANDS, size, size), dtype=np.uint8)
    scenes = set()
    for piece in sorted(pieces, key=lambda p: p["scene_id"], reverse=True):
        part = np.frombuffer(piece["pixels"], np.uint8).reshape(BANDS, piece["height"], piece["width"])
        at = out[:, piece["top"]:piece["top"] + piece["height"], piece["left"]:piece["left"] + piece["width"]]
        new = (at == 0) & (part > 0)
        if new.any():
            at[new] = part[new]
            scenes.add(piece["scene_id"])
    return out, len(scenes)


def merge(pieces: DataFrame, keys: list[str], size: int) -> DataFrame:
    """(keys, pixels, n_scenes) of every tile with an unmasked value; ``pixels``: band by band, rows from the north.

    Copies of a block are dropped before the shuffle, so a tile gathers at most four pieces of each scene.
    """
    tiles = pieces.groupBy(*keys).agg(F.collect_set("piece").alias("pieces"))
    schema = T.StructType([*[tiles.schema[k] for k in keys], T.StructField("pixels", T.BinaryType()),
                           T.StructField("n_scenes", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [overlay(x.as_py(), size) for x in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in keys], pa.array([x.tobytes() for x, _ in merged], pa.binary()),
                 pa.array([n for _, n in merged], pa.int32())], names=[*keys, "pixels", "n_scenes"])

    return tiles.mapInArrow(run, schema)


def scene_mosaic(scenes: DataFrame, blocks: DataFrame, pixel_size: float, size: int = BLOCK_PIXELS) -> DataFrame:
    """All scenes merged on one grid of tiles: (tile_col, tile_row, pixels, n_scenes), later scenes winning.

    Pixel (i, j) of the grid begins at x = i * pixel_size and y = j * pixel_size; tiles hold ``size`` x ``size`` of them
    and are numbered eastwards and northwards.
    """
    corners = scenes.select("scene_id", shift(-F.col("xmin"), pixel_size).alias("col0"),
                            shift(F.col("ymax"), pixel_size).alias("row0"))
    placed = blocks.join(corners, "scene_id")

    def tiles(block: str, zero: str) -> Column:
        """Tiles, counted eastwards or southwards from the origin, that the block's rows or columns lie in."""
        first = F.col(block) * BLOCK_PIXELS - F.col(zero)
        return F.sequence(F.floor(first / size), F.floor((first + BLOCK_PIXELS - 1) / size))

    placed = (placed.withColumn("tile_col", F.explode(tiles("block_col", "col0")))
              .withColumn("south", F.explode(tiles("block_row", "row0")))
              .withColumns({"tile_row": -F.col("south") - 1, "first_col": F.col("tile_col") * size + F.col("col0"),
                            "first_row": F.col("south") * size + F.col("row0")}))
    return merge(crop(placed, ["tile_col", "tile_row"], size), ["tile_col", "tile_row"], size)


def _coarse(df: DataFrame) -> DataFrame:
    squares = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / COARSE_CELL), F.floor(F.col(high) / COARSE_CELL)))
    return df.withColumn("gx", squares("xmin", "xmax")).withColumn("gy", squares("ymin", "ymax"))


def cut_chips(manifest: DataFrame, scenes: DataFrame, blocks: DataFrame, pixel_size: float, size: int) -> DataFrame:
    """The manifest's rows with (pixels, n_scenes) of their ground, all scenes merged; fully masked chips are left out.

    Each cell asks for the blocks it needs by their numbers, so blocks are joined by equality and each chip gets no more
    than its own pixels.
    """
    cells = _coarse(manifest.select("chip_name", "xmin", "ymin", "xmax", "ymax"))
    boxes = _coarse(scenes.select("scene_id", "xmin", "ymin", "xmax", "ymax")).select(
        "gx", "gy", "scene_id", *[F.col(c).alias(f"scene_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    west, south = F.greatest("xmin", "scene_xmin"), F.greatest("ymin", "scene_ymin")
    overlapping = ((west < F.least("xmax", "scene_xmax")) & (south < F.least("ymax", "scene_ymax"))
                   # A pair may share several coarse squares; it counts in that of its common corner.
                   & (F.floor(west / COARSE_CELL) == F.col("gx")) & (F.floor(south / COARSE_CELL) == F.col("gy")))
    pairs = cells.join(boxes, ["gx", "gy"]).where(overlapping).select(
        "chip_name", "scene_id", shift(F.col("xmin") - F.col("scene_xmin"), pixel_size).alias("first_col"),
        shift(F.col("scene_ymax") - F.col("ymax"), pixel_size).alias("first_row"))
    needed = lambda first: F.explode(F.sequence(F.floor(F.greatest(F.col(first), F.lit(0)) / BLOCK_PIXELS),
                                                F.floor((F.col(first) + size - 1) / BLOCK_PIXELS)))
    pairs = pairs.withColumn("block_row", needed("first_row")).withColumn("block_col", needed("first_col"))
    # Each copy of a block would meet every chip that needs the block.
    blocks = blocks.select("scene_id", "block_row", "block_col", "pixels").distinct()
    found = pairs.join(blocks, ["scene_id", "block_row", "block_col"])
    chips = merge(crop(found, ["chip_name"], size), ["chip_name"], size)
    return manifest.join(chips, "chip_name")
