"""Polygon geometry as Spark array expressions: parsing, projection and intersection tests.

Geometry is held as ``parts``: an array of parts, each an array of rings, each
an array of (x, y) vertices. All tests are higher-order array functions, so
they run in the JVM without a geometry library.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = "struct<x:double,y:double>"
POLYGON_JSON = "array<array<array<double>>>"
MULTIPOLYGON_JSON = "array<array<array<array<double>>>>"

# EPSG:26913 (NAD83 / UTM zone 13N): transverse Mercator on the GRS80 ellipsoid.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
UTM13_CENTRAL_MERIDIAN = -105.0
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0


def parts_lonlat(geometry: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon (coordinates as JSON text) -> parts of rings of points."""
    coords = geometry.getField("coordinates")
    as_points = lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
    polygon = F.array(F.from_json(coords, POLYGON_JSON))
    multi = F.from_json(coords, MULTIPOLYGON_JSON)
    parts = F.when(geometry.getField("type") == "Polygon", polygon).when(
        geometry.getField("type") == "MultiPolygon", multi)
    return F.transform(parts, lambda part: F.transform(part, as_points))


def _krueger_coefficients(inv_f: float):
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    alpha = [
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180 - 127 * n ** 5 / 288 + 7891 * n ** 6 / 37800,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440 + 281 * n ** 5 / 630 - 1983433 * n ** 6 / 1935360,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140 + 15061 * n ** 5 / 26880 + 167603 * n ** 6 / 181440,
        49561 * n ** 4 / 161280 - 179 * n ** 5 / 168 + 6601661 * n ** 6 / 7257600,
        34729 * n ** 5 / 80640 - 3418889 * n ** 6 / 1995840,
        212378941 * n ** 6 / 319334400,
    ]
    rectifying = 1.0 / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)
    return alpha, rectifying, math.sqrt(f * (2 - f))


def transverse_mercator(lon: Column, lat: Column, a: float = GRS80_A, inv_f: float = GRS80_INV_F,
                        lon0: float = UTM13_CENTRAL_MERIDIAN, k0: float = UTM_SCALE,
                        false_easting: float = UTM_FALSE_EASTING, false_northing: float = UTM_FALSE_NORTHING) -> Column:
    """Forward transverse Mercator by the Krueger series to sixth order (Karney, 2011): a struct (x, y)."""
    alpha, rect, e = _krueger_coefficients(inv_f)
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(lon0))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    xi1 = F.atan2(t, F.cos(lam))
    eta1 = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    xi, eta = xi1, eta1
    for j, aj in enumerate(alpha, start=1):
        xi = xi + F.lit(aj) * F.sin(F.lit(2.0 * j) * xi1) * F.cosh(F.lit(2.0 * j) * eta1)
        eta = eta + F.lit(aj) * F.cos(F.lit(2.0 * j) * xi1) * F.sinh(F.lit(2.0 * j) * eta1)
    scale = k0 * a * rect
    return F.struct((F.lit(false_easting) + F.lit(scale) * eta).alias("x"),
                    (F.lit(false_northing) + F.lit(scale) * xi).alias("y"))


def project_parts(parts: Column, **kwargs) -> Column:
    return F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda p: transverse_mercator(p["x"], p["y"], **kwargs))))


def rings(parts: Column) -> Column:
    return F.flatten(parts)


def vertices(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def edges(parts: Column) -> Column:
    """All ring edges (ax, ay, bx, by), closing each ring if its last vertex is not its first."""
    def ring_edges(ring):
        closed = F.when(F.element_at(ring, 1) == F.element_at(ring, -1), ring).otherwise(
            F.concat(ring, F.array(F.element_at(ring, 1))))
        return F.transform(F.sequence(F.lit(2), F.greatest(F.size(closed), F.lit(2))), lambda i: F.struct(
            F.element_at(closed, i - 1)["x"].alias("ax"), F.element_at(closed, i - 1)["y"].alias("ay"),
            F.element_at(closed, i)["x"].alias("bx"), F.element_at(closed, i)["y"].alias("by")))
    return F.filter(F.flatten(F.transform(rings(parts), ring_edges)), lambda e: e["bx"].isNotNull())


def bbox(parts: Column) -> Column:
    v = vertices(parts)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def edge_meets_rect(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Segment meets the closed rectangle (Liang-Barsky clipping; touching counts)."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    pairs = [(-dx, e["ax"] - x0), (dx, x1 - e["ax"]), (-dy, e["ay"] - y0), (dy, y1 - e["ay"])]
    lower = [F.when(p < 0, q / p) for p, q in pairs]
    upper = [F.when(p > 0, q / p) for p, q in pairs]
    reject = F.lit(False)
    for p, q in pairs:
        reject = reject | ((p == 0) & (q < 0))
    t0 = F.greatest(F.lit(0.0), *lower)
    t1 = F.least(F.lit(1.0), *upper)
    return ~reject & (t0 <= t1)


def point_inside(edge_list: Column, px: Column, py: Column) -> Column:
    """Even-odd rule over all edges of all rings and parts."""
    crossings = F.aggregate(edge_list, F.lit(0), lambda acc, e: acc + F.when(
        ((e["ay"] > py) != (e["by"] > py))
        & (px < (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]), 1).otherwise(0))
    return (crossings % 2) == 1


def polygon_meets_rect(edge_list: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """An edge meets the closed rectangle, or a rectangle corner is inside the polygon."""
    touches = F.exists(edge_list, lambda e: edge_meets_rect(e, x0, y0, x1, y1))
    corner = (point_inside(edge_list, x0, y0) | point_inside(edge_list, x1, y0)
              | point_inside(edge_list, x0, y1) | point_inside(edge_list, x1, y1))
    return touches | corner
