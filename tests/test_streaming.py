import numpy as np

from chiplab.streaming import ingest


def _npy(arr):
    header = "{'descr': '|u1', 'fortran_order': False, 'shape': %s, }" % (str(arr.shape),)
    header = header + " " * (63 - (10 + len(header)) % 64) + "\n"
    return b"\x93NUMPY\x01\x00" + len(header).to_bytes(2, "little") + header.encode() + arr.tobytes()


def _listing(spark, rows, folder, name):
    import datetime as dt
    import glob
    import os
    df = spark.createDataFrame([(p, dt.datetime(2021, 1, 1), len(c), c) for p, c in rows], ingest.LISTING_SCHEMA)
    staging = f"{folder}_staging/{name}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    os.replace(sorted(glob.glob(f"{staging}/part-*.parquet"))[0], f"{folder}/{name}.parquet")


def test_restart_ingests_each_file_once(spark, tmp_path):
    chip = np.full((4, 32, 32), 7, dtype=np.uint8)
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # Invented chip files: two good, one junk.
    _listing(spark, [("/d/a_b_c_d_e_20190101_1_oid5.npy", _npy(chip)), ("/d/junk.txt", b"x")], src, "one")
    ingest.start_ingest(spark, src, sink, ckpt).awaitTermination()
    # Same path again (touched later) plus a new file; a new run resumes from the checkpoint.
    _listing(spark, [("/d/a_b_c_d_e_20190101_1_oid5.npy", _npy(chip)),
                     ("/d/a_b_c_d_e_20210101_2_oid5.npy", _npy(np.zeros_like(chip)))], src, "two")
    ingest.start_ingest(spark, src, sink, ckpt).awaitTermination()
    ingest.start_ingest(spark, src, sink, ckpt).awaitTermination()
    got = sorted((r.path, r.year, r.all_masked) for r in ingest.read_chips(spark, sink).collect())
    assert got == [("/d/a_b_c_d_e_20190101_1_oid5.npy", 2019, False), ("/d/a_b_c_d_e_20210101_2_oid5.npy", 2021, True)]
    assert [(r.path, r.reason) for r in ingest.read_quarantine(spark, sink).collect()] == [("/d/junk.txt", "bad_name")]
    # The dedup state lives in RocksDB; the session setting is left as it was.
    assert ingest.ROCKSDB_PROVIDER in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert spark.conf.get(ingest.STATE_PROVIDER_CONF, None) != ingest.ROCKSDB_PROVIDER
