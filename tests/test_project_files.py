"""Building the split chip table from a project's own files, made up for the test."""

import json

import pytest

from chiplab.plans import labelling
from chiplab.sources.files import list_files

SCENE = "m_4510430_sw_13_060_2019{:02}01"


@pytest.fixture(scope="module")
def project(tmp_path_factory):
    base = tmp_path_factory.mktemp("project [new]")
    names = [f"images/deep er/[é]/{SCENE.format(1 + k % 9)}_{k}_oid{k % 20}.npy" for k in range(60)]
    for name in [*names, "images/Thumbs.db", "images/oid3.npy.aux.xml", "oid.npy"]:
        path = base / "chips" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x")
    polygons = [{"type": "Feature", "properties": {"objectid": k, "k": 1 + k % 3, "huc12": None}, "geometry": None} for k in range(20)]
    surveys = [{"type": "Feature", "geometry": None, "properties": {"feature_seq": k, "draw": float(k % 20), "notes": "two\nlines",
                                                                    "dom_overstory": "Acer" if k % 2 else "Ulmus"}} for k in range(30)]
    surveys[3]["properties"]["notes"] = "Mulligan"
    return base, polygons, surveys, names


def table(spark, base, polygons, surveys, name, indent=None):
    for layer, features in (("polygons", polygons), ("surveys", surveys)):
        (base / f"{layer}-{name}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=indent))
    return sorted(map(tuple, labelling.partition_from_files(
        spark, str(base / f"polygons-{name}.geojson").replace("[", "\\[").replace("]", "\\]"),
        str(base / f"surveys-{name}.geojson").replace("[", "\\[").replace("]", "\\]"), str(base / "chips"), excluded=()).collect()))


def test_listing_keeps_names_as_they_are(spark, project):
    base, _, _, names = project
    assert {r.path for r in list_files(spark, str(base / "chips"), "*oid*.npy").collect()} == {f"/{n}" for n in [*names, "oid.npy"]}


def test_order_and_layout_of_files_do_not_matter(spark, project):
    base, polygons, surveys, names = project
    rows = table(spark, base, polygons, surveys, "plain")
    assert len(rows) == sum(sum(s["properties"]["draw"] == k % 20 for s in surveys if s["properties"]["notes"] != "Mulligan")
                            for k in range(60))
    assert {r[6] for r in rows} == {"train", "test", "val"} and {r[0] for r in rows} <= {f"/{n}" for n in names}
    for feature in surveys:
        feature["properties"]["point_1_other"] = None
    assert table(spark, base, polygons[::-1], surveys[::-1], "turned", indent=3) == rows
