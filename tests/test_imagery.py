"""Mosaics and chips against a pixel-by-pixel NumPy version."""

import math

import numpy as np
import pytest

from chiplab.operators import imagery, spatial
from chiplab.plans import imagery as jobs
from chiplab.plans.spatial import chip_manifest
from chiplab.sources.tables import Tables

SCENES = "scene_id string, xmin double, ymin double, xmax double, ymax double"
BLOCKS = "block string, scene_id string, block_row int, block_col int, pixels binary"


class Ground:
    """The value of any point on the ground, looked up scene by scene."""

    def __init__(self, scenes, blocks, pixel):
        self.scenes = sorted(scenes, key=lambda s: s["scene_id"], reverse=True)
        self.blocks = {(b["scene_id"], b["block_row"], b["block_col"]): np.frombuffer(b["pixels"], np.uint8).reshape(4, 64, 64)
                       for b in blocks}
        self.pixel = pixel

    def tile(self, left, top, size):
        out, used = np.zeros((4, size, size), np.uint8), set()
        for r in range(size):
            for c in range(size):
                x, y = left + (c + 0.5) * self.pixel, top - (r + 0.5) * self.pixel
                for s in self.scenes:
                    col, row = math.floor((x - s["xmin"]) / self.pixel), math.floor((s["ymax"] - y) / self.pixel)
                    block = self.blocks.get((s["scene_id"], row // 64, col // 64))
                    if block is not None:
                        new = (out[:, r, c] == 0) & (block[:, row % 64, col % 64] > 0)
                        if new.any():
                            out[new, r, c] = block[new, row % 64, col % 64]
                            used.add(s["scene_id"])
        return out.tobytes(), len(used)


@pytest.fixture(scope="module")
def imaged(spark):
    """Three made-up scenes, shifted by parts of a pixel, with masked ground, a missing block and a repeated one."""
    rng = np.random.default_rng(9)
    scenes = [("b", 1000.3, 700.0, 1400.0, 1201.1), ("a", 1100.0, 800.0, 1500.0, 1300.0), ("c", 900.9, 600.0, 1150.0, 999.5)]
    blocks = []
    for scene, *_ in scenes:
        for row in range(2):
            for col in range(2):
                pixels = rng.integers(0, 3, (4, 64, 64), dtype=np.uint8) * rng.integers(1, 100, dtype=np.uint8)
                pixels[:, :40] = 0
                blocks.append((f"{scene}/{row}/{col}", scene, row, col, pixels.tobytes()))
    blocks = blocks[1:] + blocks[2:4]
    return spark.createDataFrame(scenes, SCENES), spark.createDataFrame(blocks, BLOCKS)


def test_mosaic_of_shifted_scenes(imaged):
    scenes, blocks = imaged
    ground = Ground(scenes.collect(), blocks.collect(), 3.0)
    got = {(r.tile_col, r.tile_row): (bytes(r.pixels), r.n_scenes) for r in imagery.scene_mosaic(scenes, blocks, 3.0, 32).collect()}
    want = {}
    for i in range(800 // 96, 1600 // 96 + 1):
        for j in range(400 // 96, 1400 // 96 + 1):
            tile = ground.tile(i * 96.0, (j + 1) * 96.0, 32)
            if tile[1]:
                want[i, j] = tile
    assert got == want


def test_chips_between_scenes(spark, imaged):
    scenes, blocks = imaged
    cells = [(f"chip{k}", x, y - 60.0, x + 60.0, y) for k, (x, y) in enumerate(
        [(1000.3, 1201.1), (1150.0, 1000.7), (1091.2, 1010.4), (950.0, 1000.0), (5000.0, 5000.0), (1300.0, 1250.0), (1180.0, 1060.0)])]
    manifest = spark.createDataFrame(cells, "chip_name string, xmin double, ymin double, xmax double, ymax double")
    got = {r.chip_name: (bytes(r.pixels), r.n_scenes) for r in imagery.cut_chips(manifest, scenes, blocks, 3.0, 20).collect()}
    ground = Ground(scenes.collect(), blocks.collect(), 3.0)
    want = {name: ground.tile(x, top, 20) for name, x, _, _, top in cells}
    assert got == {k: v for k, v in want.items() if v[1]} and 0 < len(got) < len(cells)


def test_copies_of_blocks_dont_multiply_the_work(spark, imaged, monkeypatch):
    scenes, blocks = imaged
    manifest = spark.createDataFrame([("chip", 1150.0, 940.7, 1210.0, 1000.7)],
                                     "chip_name string, xmin double, ymin double, xmax double, ymax double")
    sizes, crop = [], imagery.crop
    monkeypatch.setattr(imagery, "crop", lambda rows, *rest: sizes.append(rows.count()) or crop(rows, *rest))
    for table in (blocks.dropDuplicates(), blocks.union(blocks).union(blocks)):
        imagery.cut_chips(manifest, scenes, table, 3.0, 20)
    assert sizes[0] == sizes[1] > 0


def test_export_of_the_project(spark, sf):
    """A few of the stored chips, and every cell that gave none."""
    t = Tables(spark, sf)
    chips = {r.chip_name: r for r in jobs.chip_export(spark, sf).collect()}
    planned = chip_manifest(spark, sf).orderBy("chip_name").collect()
    ground = Ground(spatial.scenes_in_period(t.scenes).collect(), t.scene_pixels.collect(), 4.8)
    assert chips and set(chips) <= {p.chip_name for p in planned}
    missing = [p for p in planned if p.chip_name not in chips]
    for p in planned[::max(1, len(planned) // 12)] + missing[:5]:
        pixels, n = ground.tile(p.xmin, p.ymax, 32)
        chip = chips.get(p.chip_name)
        assert (bytes(chip.pixels), chip.n_scenes, chip.epsg, chip.xmin) == (pixels, n, 26913, p.xmin) if n else chip is None
