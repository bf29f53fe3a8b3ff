import datetime as dt
import json
import math
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chiplab.operators import spatial as ops
from chiplab.plans import spatial
from chiplab.sources import geojson
from tests.oracle import assert_matches

SQL_CASES = [
    (spatial.scenes_in_period, spatial.SCENES_IN_PERIOD_SQL),
    (spatial.scene_band_check, spatial.SCENE_BAND_CHECK_SQL),
    (spatial.scene_grid_cells, spatial.SCENE_GRID_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


# Brute force, independent of the library: series projection in plain Python
# and segment tests by orientation.

def tm(lon, lat):
    a, f = 6378137.0, 1 / 298.257222101
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)
    al = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180 - 127 * n ** 5 / 288 + 7891 * n ** 6 / 37800,
          13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440 + 281 * n ** 5 / 630 - 1983433 * n ** 6 / 1935360,
          61 * n ** 3 / 240 - 103 * n ** 4 / 140 + 15061 * n ** 5 / 26880 + 167603 * n ** 6 / 181440,
          49561 * n ** 4 / 161280 - 179 * n ** 5 / 168 + 6601661 * n ** 6 / 7257600,
          34729 * n ** 5 / 80640 - 3418889 * n ** 6 / 1995840, 212378941 * n ** 6 / 319334400]
    e = math.sqrt(f * (2 - f))
    phi, lam = math.radians(lat), math.radians(lon + 105)
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi, eta = math.atan2(t, math.cos(lam)), math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    x = eta + sum(al[j] * math.cos(2 * (j + 1) * xi) * math.sinh(2 * (j + 1) * eta) for j in range(6))
    y = xi + sum(al[j] * math.sin(2 * (j + 1) * xi) * math.cosh(2 * (j + 1) * eta) for j in range(6))
    return 500000 + 0.9996 * big_a * x, 0.9996 * big_a * y


def _orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return 0 if v == 0 else (1 if v > 0 else -1)


def _on(a, b, c):
    return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])


def seg_cross(p1, p2, q1, q2):
    d1, d2, d3, d4 = _orient(q1, q2, p1), _orient(q1, q2, p2), _orient(p1, p2, q1), _orient(p1, p2, q2)
    if d1 * d2 < 0 and d3 * d4 < 0:
        return True
    return ((d1 == 0 and _on(q1, q2, p1)) or (d2 == 0 and _on(q1, q2, p2))
            or (d3 == 0 and _on(p1, p2, q1)) or (d4 == 0 and _on(p1, p2, q2)))


def meets(rings, x0, y0, x1, y1):
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    sides = list(zip(corners, corners[1:] + corners[:1]))
    edges = [(r[i], r[i + 1]) for r in rings for i in range(len(r) - 1)]
    for a, b in edges:
        if any(x0 <= p[0] <= x1 and y0 <= p[1] <= y1 for p in (a, b)):
            return True
        if any(seg_cross(a, b, c, d) for c, d in sides):
            return True
    for px, py in corners:
        inside = False
        for a, b in edges:
            if (a[1] > py) != (b[1] > py) and px < (b[0] - a[0]) * (py - a[1]) / (b[1] - a[1]) + a[0]:
                inside = not inside
        if inside:
            return True
    return False


def _draws(folder):
    return pq.read_table(os.path.join(folder, "draws.parquet")).to_pylist()


def _rings(geometry):
    coords = json.loads(geometry["coordinates"])
    parts = [coords] if geometry["type"] == "Polygon" else coords
    return [[tm(x, y) for x, y in ring] for part in parts for ring in part]


def _scenes(folder):
    rows = pq.read_table(os.path.join(folder, "scenes.parquet")).to_pylist()
    return [s for s in rows if dt.date(2019, 1, 1) <= s["acquired"] < dt.date(2022, 1, 1)]


def test_projection_matches_series(spark, sf):
    got = {r.objectid: r for r in spatial.reproject_draws(spark, sf).collect()}
    for d in _draws(sf):
        if d["geometry"] is None:
            assert d["objectid"] not in got
            continue
        want = _rings(d["geometry"])
        flat = [p for part in got[d["objectid"]].parts for ring in part for p in ring]
        assert len(flat) == sum(len(r) for r in want)
        for p, (x, y) in zip(flat, [p for r in want for p in r]):
            assert abs(p.x - x) < 1e-3 and abs(p.y - y) < 1e-3


def test_projection_example(spark):
    from chiplab.functions.geometry import transverse_mercator
    r = spark.range(1).select(transverse_mercator(F.lit(-105.0), F.lit(45.0)).alias("p")).first().p
    assert r.x == pytest.approx(500000.000, abs=1e-3) and r.y == pytest.approx(4982950.400, abs=1e-3)


def _first_scenes(folder):
    scenes = sorted(_scenes(folder), key=lambda s: s["scene_id"].encode())
    out = {}
    for d in _draws(folder):
        if d["geometry"] is None:
            continue
        rings = _rings(d["geometry"])
        for s in scenes:
            if meets(rings, s["xmin"], s["ymin"], s["xmax"], s["ymax"]):
                out[d["objectid"]] = s
                break
    return out


def test_first_scene_matches_brute_force(spark, sf):
    want = {k: v["scene_id"] for k, v in _first_scenes(sf).items()}
    got = {r.objectid: r.scene_id for r in spatial.first_scene_per_draw(spark, sf).collect()}
    assert got == want


def test_draw_cells_match_brute_force(spark, sf):
    s = 153.6
    want = set()
    draws = {d["objectid"]: d for d in _draws(sf)}
    for oid, scene in _first_scenes(sf).items():
        rings = _rings(draws[oid]["geometry"])
        n_cols = math.ceil((scene["xmax"] - scene["xmin"]) / s)
        n_rows = math.ceil((scene["ymax"] - scene["ymin"]) / s)
        xs = [p[0] for r in rings for p in r]
        ys = [p[1] for r in rings for p in r]
        for row in range(n_rows):
            y0, y1 = scene["ymax"] - (row + 1) * s, scene["ymax"] - row * s
            if y0 > max(ys) or y1 < min(ys):
                continue
            for col in range(n_cols):
                x0, x1 = scene["xmin"] + col * s, scene["xmin"] + (col + 1) * s
                if meets(rings, x0, y0, x1, y1):
                    want.add((oid, scene["scene_id"], row * n_cols + col))
    got = {(r.objectid, r.scene_id, r.cid) for r in spatial.draw_cells(spark, sf).collect()}
    assert got == want
    counts = {r.objectid: (r.n_cells, r.n_polygons) for r in spatial.chip_counts(spark, sf).collect()}
    assert counts[None] == (len(want), len({w[0] for w in want}))


def test_hole_and_touching_cells(spark):
    # An invented square polygon with a square hole; cells are 10 m.
    outer = [(0, 0), (50, 0), (50, 50), (0, 50), (0, 0)]
    hole = [(10, 10), (40, 10), (40, 40), (10, 40), (10, 10)]
    pt = lambda r: [{"x": float(x), "y": float(y)} for x, y in r]
    shapes = spark.createDataFrame([(1, [[pt(outer), pt(hole)]])],
                                   "objectid long, parts array<array<array<struct<x:double,y:double>>>>")
    from chiplab.functions import geometry as G
    shapes = shapes.select("objectid", G.edges(F.col("parts")).alias("edges"), G.bbox(F.col("parts")).alias("bbox"))
    scenes = spark.createDataFrame([("s", dt.date(2020, 1, 1), -20.0, -20.0, 80.0, 80.0)],
                                   "scene_id string, acquired date, xmin double, ymin double, xmax double, ymax double")
    first = ops.first_scene(shapes, scenes)
    cells = {r.cid for r in ops.draw_cells(shapes, first, scenes, size=10.0).collect()}
    n_cols = 10
    cid = lambda x0, y0: int((80 - (y0 + 10)) // 10) * n_cols + int((x0 + 20) // 10)
    assert cid(20, 20) not in cells            # wholly inside the hole
    assert cid(10, 10) in cells                # touches the hole's edge
    assert cid(0, 0) in cells                  # inside the ring
    assert cid(50, 20) in cells                # touches the outer edge from outside
    assert cid(60, 20) not in cells            # outside


def test_cells_of_random_polygons_match_brute_force(spark):
    # Invented rings on whole and half cell borders: level, upright and crossing edges, holes, parts beyond the grid.
    rng = random.Random(4)
    polygons = {}
    for oid in range(60):
        count = 1 if oid % 3 else 2
        rings = [[(rng.randrange(-6, 27) * 5.0, rng.randrange(-6, 27) * 5.0) for _ in range(rng.randrange(3, 8))]
                 for _ in range(count)]
        polygons[oid] = [r + r[:1] for r in rings]
    rows = [(oid, [[[{"x": x, "y": y} for x, y in r] for r in rings]]) for oid, rings in polygons.items()]
    shapes = ops.polygon_shapes(spark.createDataFrame(
        rows, "objectid long, parts array<array<array<struct<x:double,y:double>>>>"))
    scenes = spark.createDataFrame([("s", 0.0, 0.0, 100.0, 100.0)],
                                   "scene_id string, xmin double, ymin double, xmax double, ymax double")
    first = shapes.select("objectid", F.lit("s").alias("scene_id"))
    cells = [(r.objectid, r.cid) for r in ops.draw_cells(shapes, first, scenes, size=10.0).collect()]
    want = {(oid, row * 10 + col) for oid, rings in polygons.items() for row in range(10) for col in range(10)
            if meets(rings, col * 10.0, 90.0 - row * 10, col * 10.0 + 10, 100.0 - row * 10)}
    assert len(cells) == len(set(cells))
    assert set(cells) == want


def test_features_roundtrip(spark, sf):
    got = {r.objectid: r for r in spatial.draw_features_roundtrip(spark, sf).collect()}
    rows = _draws(sf)
    assert len(got) == len(rows)
    for d in rows:
        g = got[d["objectid"]]
        assert (g.k, g.huc12, g.area_acres) == (d["k"], d["huc12"], d["area_acres"])
        if d["geometry"] is None:
            assert g.geometry is None
        else:
            assert g.geometry.type == d["geometry"]["type"]
            assert json.loads(g.geometry.coordinates) == json.loads(d["geometry"]["coordinates"])


def test_feature_collection_gives_its_features(spark, tmp_path):
    ring = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    features = [{"type": "Feature", "properties": {"id": 1, "name": "a"}, "geometry": {"type": "Polygon", "coordinates": ring}},
                {"type": "Feature", "properties": {"id": 2}, "geometry": None}]
    for name, part in (("full", features), ("empty", [])):
        (tmp_path / f"{name}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": part}, indent=1))
    properties = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    first, second = geojson.read_feature_collections(spark, str(tmp_path), properties).orderBy("id").collect()
    assert (first.id, first.name, first.geometry.type, json.loads(first.geometry.coordinates)) == (1, "a", "Polygon", ring)
    assert (second.id, second.name, second.geometry) == (2, None, None)
