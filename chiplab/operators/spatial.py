"""Planning the chip export: scenes, grids, polygon-scene and polygon-cell matching.

Matching never forms all polygon x scene or polygon x cell pairs: polygons
and footprints are exploded to coarse grid keys and equi-joined before the
exact test, and cells are found by tracing a polygon's edges through the grid
and filling the rows between them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiplab.functions import geometry as G
from chiplab.functions import names

# Imagery period of the export (start inclusive, end exclusive), the chip cell
# size (256 pixels of 0.6 m) and the CRS of the scene grids.
PERIOD_START = _dt.date(2019, 1, 1)
PERIOD_END = _dt.date(2022, 1, 1)
PIXEL_SIZE = 0.6
CHIP_PIXELS = 256
CELL_SIZE = PIXEL_SIZE * CHIP_PIXELS
GRID_EPSG = 26913
REQUIRED_BANDS = ("R", "G", "B", "N")
# Side of the coarse grid used only to find candidate polygon-scene pairs.
COARSE_CELL = 5000.0


def scenes_in_period(scenes: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return scenes.where((F.col("acquired") >= F.lit(start)) & (F.col("acquired") < F.lit(end)))


def scene_band_check(scenes: DataFrame, required=REQUIRED_BANDS) -> DataFrame:
    """Scenes lacking any required band, with the missing bands in the required order."""
    need = F.array(*[F.lit(b) for b in required])
    missing = F.filter(need, lambda b: ~F.array_contains(F.col("bands"), b))
    return (scenes.select("scene_id", "acquired", missing.alias("missing"))
            .where(F.size("missing") > 0))


def grid_shape(size: float = CELL_SIZE):
    n_cols = F.ceil((F.col("xmax") - F.col("xmin")) / F.lit(size)).cast("int")
    n_rows = F.ceil((F.col("ymax") - F.col("ymin")) / F.lit(size)).cast("int")
    return n_cols, n_rows


def cell_bounds(sxmin, symax, row, col, size: float = CELL_SIZE):
    s = F.lit(size)
    return (sxmin + col * s, symax - (row + F.lit(1)) * s, sxmin + (col + F.lit(1)) * s, symax - row * s)


def scene_grid_cells(scenes: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    """Cells covering each scene, 0-based from the upper-left corner, cid = row * n_cols + col."""
    n_cols, n_rows = grid_shape(size)
    with_shape = scenes.select("scene_id", "xmin", "ymax", n_cols.alias("n_cols"), n_rows.alias("n_rows"))
    cells = with_shape.select("*", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("row")) \
        .where(F.col("n_rows") > 0) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col")).where(F.col("n_cols") > 0)
    x0, y0, x1, y1 = cell_bounds(F.col("xmin"), F.col("ymax"), F.col("row"), F.col("col"), size)
    return cells.select("scene_id", (F.col("row") * F.col("n_cols") + F.col("col")).cast("bigint").alias("cid"),
                        F.col("row").cast("int"), F.col("col").cast("int"),
                        x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax"))


def project_draws(draws: DataFrame) -> DataFrame:
    """Polygons with vertices in EPSG:26913 metres (objectid, type, parts)."""
    valid = draws.where(F.col("geometry").isNotNull())
    return valid.select("objectid", F.col("geometry.type").alias("type"),
                        G.project_parts(G.parts_lonlat(F.col("geometry"))).alias("parts"))


def polygon_shapes(projected: DataFrame) -> DataFrame:
    return projected.where(F.col("parts").isNotNull()).select(
        "objectid", G.edges(F.col("parts")).alias("edges"), G.bbox(F.col("parts")).alias("bbox"))


def _explode_coarse(df: DataFrame, x0, y0, x1, y1, size: float = COARSE_CELL) -> DataFrame:
    gx = F.sequence(F.floor(x0 / size).cast("long"), F.floor(x1 / size).cast("long"))
    gy = F.sequence(F.floor(y0 / size).cast("long"), F.floor(y1 / size).cast("long"))
    return df.withColumn("gx", F.explode(gx)).withColumn("gy", F.explode(gy))


def first_scene(shapes: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per polygon, the smallest scene_id whose closed footprint the polygon meets."""
    b = F.col("bbox")
    poly_keys = _explode_coarse(shapes.select("objectid", "bbox"), b["xmin"], b["ymin"], b["xmax"], b["ymax"])
    scene_keys = _explode_coarse(scenes.select("scene_id", "xmin", "ymin", "xmax", "ymax"),
                                 F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    bbox_overlap = ((F.col("bbox.xmin") <= F.col("xmax")) & (F.col("bbox.xmax") >= F.col("xmin"))
                    & (F.col("bbox.ymin") <= F.col("ymax")) & (F.col("bbox.ymax") >= F.col("ymin")))
    pairs = (poly_keys.join(scene_keys, ["gx", "gy"]).where(bbox_overlap)
             .select("objectid", "scene_id").distinct())
    cand = (pairs.join(shapes.select("objectid", "edges"), "objectid")
            .join(scenes.select("scene_id", "acquired", "xmin", "ymin", "xmax", "ymax"), "scene_id"))
    hit = cand.where(G.polygon_meets_rect(F.col("edges"), F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")))
    best = hit.groupBy("objectid").agg(F.min_by(F.struct("scene_id", "acquired"), F.col("scene_id")).alias("_s"))
    return best.select("objectid", F.col("_s.scene_id").alias("scene_id"), F.col("_s.acquired").alias("acquired"))


def _explode_cells(df: DataFrame, name: str, low, high, count) -> DataFrame:
    """Adds ``name``: every cell number from ``low`` - 1 to ``high`` + 1 that is in 0 to ``count`` - 1.

    The margin of one covers rounding; exact tests follow.
    """
    first, last = F.greatest(low - 1, F.lit(0)).cast("int"), F.least(high + 1, count - 1).cast("int")
    return df.where(first <= last).withColumn(name, F.explode(F.sequence(first, last)))


def _traced_cells(passes: DataFrame, size: float) -> DataFrame:
    """Cells that an edge meets, from (edge, row) pairs: only columns that the edge passes within the row are tried."""
    e, x = F.col("e"), lambda y: F.col("e.ax") + (y - F.col("e.ay")) * (F.col("e.bx") - F.col("e.ax")) / (
        F.col("e.by") - F.col("e.ay"))
    left, right = F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"])
    _, bottom, _, top = cell_bounds(F.col("sxmin"), F.col("symax"), F.col("row"), F.lit(0), size)
    at = [F.least(F.greatest(x(F.least(F.greatest(y, bottom), top)), left), right) for y in (e["ay"], e["by"])]
    # Where an edge is all but level, its crossing with a row's border is uncertain: its whole width is tried.
    level = F.abs(e["by"] - e["ay"]) < size * 1e-6
    spans = passes.select("*", F.when(level, left).otherwise(F.least(*at)).alias("from"),
                          F.when(level, right).otherwise(F.greatest(*at)).alias("to"))
    column = lambda name: F.floor((F.col(name) - F.col("sxmin")) / size)
    cells = _explode_cells(spans, "col", column("from"), column("to"), F.col("n_cols"))
    return cells.where(G.edge_meets_rect(e, *cell_bounds(F.col("sxmin"), F.col("symax"), F.col("row"), F.col("col"), size)))


def _filled_cells(passes: DataFrame, size: float) -> DataFrame:
    """Cells whose lower left corner is inside by the even-odd rule: those between the 1st and 2nd crossing of the
    row's lower border, the 3rd and 4th, and so on. A cell that no edge meets is inside wherever this corner is."""
    a, b = (F.struct(F.col(f"e.{p}x").alias("x"), F.col(f"e.{p}y").alias("y")) for p in "ab")
    y = F.col("symax") - (F.col("row") + 1) * F.lit(size)
    crossing = (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]
    keys = ["objectid", "scene_id", "sxmin", "symax", "n_cols", "row"]
    rows = passes.where((a["y"] > y) != (b["y"] > y)).groupBy(*keys).agg(F.sort_array(F.collect_list(crossing)).alias("x"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("x") - 1, F.lit(2)), lambda i: F.struct(
        F.element_at("x", i).alias("from"), F.element_at("x", i + 1).alias("to")))
    spans = rows.where(F.size("x") > 1).select(*keys, F.inline(pairs))
    column = lambda name: F.floor((F.col(name) - F.col("sxmin")) / size)
    cells = _explode_cells(spans, "col", column("from"), column("to"), F.col("n_cols"))
    corner = F.col("sxmin") + F.col("col") * F.lit(size)
    return cells.where((corner >= F.col("from")) & (corner < F.col("to")))


def draw_cells(shapes: DataFrame, first: DataFrame, scenes: DataFrame, size: float = CELL_SIZE) -> DataFrame:
    """Cells of each polygon's first scene that the polygon itself meets. ``shapes`` holds each polygon once.

    Every edge is traced through the cells it passes, then every row of cells is filled between its edges, so the
    work follows the edges plus the cells found, not their product.
    """
    n_cols, n_rows = grid_shape(size)
    grids = scenes.select("scene_id", F.col("xmin").alias("sxmin"), F.col("ymax").alias("symax"),
                          n_cols.alias("n_cols"), n_rows.alias("n_rows"))
    edges = (first.select("objectid", "scene_id").join(shapes.select("objectid", "edges"), "objectid")
             .join(grids, "scene_id").withColumn("e", F.explode("edges")).drop("edges"))
    row = lambda y: F.floor((F.col("symax") - y) / size)
    passes = _explode_cells(edges, "row", row(F.greatest("e.ay", "e.by")), row(F.least("e.ay", "e.by")), F.col("n_rows"))
    keys = ["objectid", "scene_id", "sxmin", "symax", "n_cols", "row", "col"]
    met = _traced_cells(passes, size).select(*keys).union(_filled_cells(passes, size).select(*keys)).distinct()
    x0, y0, x1, y1 = cell_bounds(F.col("sxmin"), F.col("symax"), F.col("row"), F.col("col"), size)
    return met.select("objectid", "scene_id", (F.col("row") * F.col("n_cols") + F.col("col")).cast("bigint").alias("cid"),
                      x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax"))


def chip_manifest(cells: DataFrame, first: DataFrame, epsg: int = GRID_EPSG) -> DataFrame:
    """One named, bounded cell per chip to cut."""
    named = cells.join(first.select("objectid", "acquired"), "objectid")
    return named.select(names.chip_name(F.col("scene_id"), F.col("cid"), F.col("objectid")).alias("chip_name"),
                        "objectid", "scene_id", "cid", "acquired", F.lit(epsg).alias("epsg"),
                        "xmin", "ymin", "xmax", "ymax")


def chip_counts(manifest: DataFrame) -> DataFrame:
    """Cells per polygon, plus a total row (objectid null) with the number of polygons."""
    per = manifest.groupBy("objectid").agg(F.count(F.lit(1)).cast("bigint").alias("n_cells"))
    total = per.agg(F.lit(None).cast("bigint").alias("objectid"), F.sum("n_cells").cast("bigint").alias("n_cells"),
                    F.count(F.lit(1)).cast("bigint").alias("n_polygons"))
    return per.withColumn("n_polygons", F.lit(1).cast("bigint")).unionByName(total)
