import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chiplab.functions import pixels
from chiplab.operators import raster as raster_ops
from chiplab.plans import raster
from chiplab.sources.tables import Tables
from tests.oracle import assert_matches

CASES = [
    (raster.chip_ingest, raster.CHIP_INGEST_SQL),
    (raster.empty_chips, raster.EMPTY_CHIPS_SQL),
    (raster.select_bands, raster.SELECT_BANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)


def _npy(arr, fortran=False):
    header = "{'descr': '|u1', 'fortran_order': %s, 'shape': %s, }" % (fortran, str(arr.shape))
    header = header + " " * (63 - (10 + len(header)) % 64) + "\n"
    return b"\x93NUMPY\x01\x00" + len(header).to_bytes(2, "little") + header.encode() + arr.tobytes()


def _good_chips(folder):
    """Brute force: decode every file with numpy; keep well-formed (4, 32, 32) uint8 chips."""
    t = pq.read_table(os.path.join(folder, "chip_files.parquet"), columns=["path", "content"]).to_pydict()
    out = {}
    for path, content in zip(t["path"], t["content"]):
        base = path.rsplit("/", 1)[-1]
        if not base.endswith(".npy") or "_oid" not in base or base.split("_oid")[-1][:-4].isdigit() is False:
            continue
        if not content.startswith(b"\x93NUMPY"):
            continue
        hlen = int.from_bytes(content[8:10], "little")
        data = content[10 + hlen:]
        if len(data) != 4096:
            continue
        out[path] = np.frombuffer(data, dtype=np.uint8).reshape(4, 32, 32)
    return out


def test_ingest_quarantines_made_up_bad_files(spark):
    good = np.arange(4096, dtype=np.uint8).reshape(4, 32, 32)
    rows = [  # invented files: a good chip, a truncated one, wrong shape, wrong dtype, junk, Fortran order, bad name
        ("/x/a_b_c_d_e_20190101x_5_oid9.npy", _npy(good)),
        ("/x/a_b_c_d_e_20190101_6_oid9.npy", _npy(good)[:-10]),
        ("/x/a_b_c_d_e_20190101_7_oid9.npy", _npy(good.reshape(4, 64, 16))),
        ("/x/a_b_c_d_e_20190101_8_oid9.npy", _npy(good.astype(np.uint16)).replace(b"|u1", b"<u2")),
        ("/x/a_b_c_d_e_20190101_9_oid9.npy", b"junk"),
        ("/x/a_b_c_d_e_20190101_10_oid9.npy", _npy(good, fortran=True)),
        ("/x_oid3/Thumbs.db", _npy(good)),
        ("/x/a_b_c_d_e_20190101_11_oidNA.npy", _npy(good)),
    ]
    df = spark.createDataFrame(rows, "path string, content binary")
    files = raster_ops.checked(df)
    ok, bad = raster_ops.good_chips(files), raster_ops.quarantine(files)
    got = {r.path: r for r in ok.collect()}
    assert list(got) == ["/x/a_b_c_d_e_20190101x_5_oid9.npy"]
    r = got["/x/a_b_c_d_e_20190101x_5_oid9.npy"]
    assert (r.oid, r.cid, r.year, r.scene_id, r.all_masked) == (9, 5, 2019, "a_b_c_d_e_20190101x", False)
    assert bytes(r.pixels) == good.tobytes()
    reasons = dict((r.path, r.reason) for r in bad.collect())
    assert reasons == {
        "/x/a_b_c_d_e_20190101_6_oid9.npy": "bad_length",
        "/x/a_b_c_d_e_20190101_7_oid9.npy": "bad_header",
        "/x/a_b_c_d_e_20190101_8_oid9.npy": "bad_header",
        "/x/a_b_c_d_e_20190101_9_oid9.npy": "not_npy",
        "/x/a_b_c_d_e_20190101_10_oid9.npy": "bad_header",
        "/x_oid3/Thumbs.db": "bad_name",
        "/x/a_b_c_d_e_20190101_11_oidNA.npy": "bad_name",
    }


def test_pixel_operations_match_numpy(spark, sf):
    want = _good_chips(sf)
    chips = raster.chips(Tables(spark, sf))
    norm = {r.path: np.array(r.values) for r in raster_ops.normalize(chips).collect()}
    feats = {r.path: np.array(r.features) for r in raster_ops.features(chips).collect()}
    lay = {r.path: (bytes(r.band_last), bytes(r.restored)) for r in raster_ops.relayout(chips).collect()}
    assert set(norm) == set(want)
    for path, arr in want.items():
        np.testing.assert_allclose(norm[path], arr.reshape(-1) / 255.0)
        np.testing.assert_allclose(feats[path], arr.reshape(4, -1).mean(axis=1) / 255.0)
        assert lay[path][0] == arr.transpose(1, 2, 0).tobytes()
        assert lay[path][1] == arr.tobytes()


def test_flips(spark):
    band = np.array([[1, 2], [3, 4]], dtype=np.uint8)
    df = spark.createDataFrame([("p", band.tobytes())], "path string, pixels binary")
    shape = (1, 2, 2)
    get = lambda ph, pv: bytes(raster_ops.flip_augment(df, ph, pv, 1, 2, shape).first().pixels)
    assert get(None, None) == band.tobytes()
    assert get(1.0, None) == np.array([[2, 1], [4, 3]], dtype=np.uint8).tobytes()
    assert get(None, 1.0) == np.array([[3, 4], [1, 2]], dtype=np.uint8).tobytes()
    assert get(1.0, 1.0) == np.array([[4, 3], [2, 1]], dtype=np.uint8).tobytes()


def test_flip_rates_and_double_flip(spark, sf):
    chips = raster.chips(Tables(spark, sf))
    out = raster_ops.flip_augment(chips, 0.5, 0.2, 7, 3)
    rate = out.agg(F.avg(F.col("hflip").cast("double")), F.avg(F.col("vflip").cast("double"))).first()
    assert 0.35 < rate[0] < 0.65 and 0.08 < rate[1] < 0.32
    again = raster_ops.flip_augment(out.select("path", "pixels"), 0.5, 0.2, 7, 3)
    back = dict((r.path, bytes(r.pixels)) for r in again.collect())
    orig = dict((r.path, bytes(r.pixels)) for r in chips.collect())
    assert back == orig


def test_mosaic_matches_brute_force(spark):
    a = np.array([0, 5, 0, 0], dtype=np.uint8)
    b = np.array([7, 0, 0, 0], dtype=np.uint8)
    c = np.array([9, 9, 0, 1], dtype=np.uint8)
    rows = [  # invented layers of two cells
        ("/p/2021_a", 1, 10, 2021, a.tobytes()),
        ("/p/2021_z", 1, 10, 2021, b.tobytes()),
        ("/p/2019_c", 1, 10, 2019, c.tobytes()),
        ("/p/2019_c", 2, 11, 2019, c.tobytes()),
    ]
    df = spark.createDataFrame(rows, "path string, oid long, cid long, year int, pixels binary")
    got = {(r.oid, r.cid): (bytes(r.pixels), r.n_layers, r.latest_year) for r in raster_ops.mosaic(df).collect()}
    # 2021 first (larger path z first), then 2019.
    assert got[(1, 10)] == (bytes([7, 5, 0, 1]), 3, 2021)
    assert got[(2, 11)] == (c.tobytes(), 1, 2019)


def test_mosaic_of_a_hot_cell_over_many_partitions(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):  # invented layers: one cell holds most of them, bytes mostly masked
        oid, cid = (1, 1) if i % 4 else (2 + i % 3, 7)
        layer = rng.integers(1, 256, 16, dtype=np.uint8) * (rng.random(16) < 0.05)
        rows.append((f"/p/{i:04d}", oid, cid, 2019 + i % 3, layer.astype(np.uint8).tobytes()))
    df = spark.createDataFrame(rows, "path string, oid long, cid long, year int, pixels binary")
    want = {}
    for key in {(r[1], r[2]) for r in rows}:
        layers = sorted((r for r in rows if (r[1], r[2]) == key), key=lambda r: (r[3], r[0]), reverse=True)
        acc = np.zeros(16, dtype=np.uint8)
        for r in reversed(layers):
            b = np.frombuffer(r[4], dtype=np.uint8)
            acc = np.where(b != 0, b, acc)
        want[key] = (acc.tobytes(), len(layers), max(r[3] for r in layers))
    for parts in (3, 200):
        got = {(r.oid, r.cid): (bytes(r.pixels), r.n_layers, r.latest_year)
               for r in raster_ops.mosaic(df, partitions=parts).collect()}
        assert got == want


def test_select_bands_rejects_unknown(spark):
    with pytest.raises(ValueError):
        pixels.select_bands(F.col("pixels"), ["R", "X"])


def test_normalize_values_wraps(spark):
    df = spark.createDataFrame([([-1, 300, 255, 0],)], "v array<int>")
    got = df.select(pixels.normalize_values(F.col("v"))).first()[0]
    assert got == pytest.approx([1.0, 44 / 255, 1.0, 0.0])


def test_ingest_of_a_folder_of_files(spark, tmp_path):
    chip = np.arange(4096, dtype=np.uint8).reshape(4, 32, 32)
    for scene in ("one", "two"):  # made-up chip files in two folders
        (tmp_path / scene).mkdir()
        (tmp_path / scene / f"a_b_c_d_{scene}_20190101x_5_oid9.npy").write_bytes(_npy(chip))
    (tmp_path / "two" / "notes.npy").write_bytes(b"junk")
    got = raster.chip_ingest(spark, "", str(tmp_path / "out"), files_glob=str(tmp_path / "*" / "*.npy")).collect()
    assert sorted((r.path.rsplit("/", 2)[1], r.oid, r.year, bytes(r.pixels) == chip.tobytes()) for r in got) == [
        ("one", 9, 2019, True), ("two", 9, 2019, True)]


def test_normalizing_returns_a_large_batch_in_small_parts():
    chips = pd.Series([bytes([k % 256]) * 4096 for k in range(1000)])
    got = list(pixels.normalize_bytes.func(iter([chips])))
    assert max(map(len, got)) * 4096 <= pixels.PART_BYTES
    assert [v[-1] for part in got for v in part] == [k % 256 / 255 for k in range(1000)]


def test_mosaics_leave_a_large_batch_in_small_parts():
    layers = pd.DataFrame({"oid": range(1000), "cid": 1, "year": 2020, "pixels": [bytes([1]) * 4096] * 1000, "_part": 0})
    got = list(raster_ops._merge_sorted_runs(iter([layers])))
    assert max(map(len, got)) * 4096 <= pixels.PART_BYTES + 4096
    assert [oid for part in got for oid in part["oid"]] == list(range(1000))
