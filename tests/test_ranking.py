import random

from pyspark.sql import functions as F

from chiplab.operators.ranking import rank_by_buckets, rank_by_key, rank_by_key_within, uniform_bucket, with_bound_bucket


def _rows(spark):
    rng = random.Random(3)
    # a third of the rows share one key, the rest are spread; names break ties
    rows = [("g%d" % (i % 2), 5.0 if i % 3 == 0 else rng.random() * 10, "n%04d" % i) for i in range(600)]
    return rows, spark.createDataFrame(rows, "g string, key double, name string")


def test_rank_by_key_is_exact_with_a_hot_key(spark):
    rows, df = _rows(spark)
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    for buckets in (4, 1024):
        got = {r.name: r.rank for r in rank_by_key(df, "key", ["name"], buckets=buckets).collect()}
        assert got == want


def test_rank_by_key_within_groups(spark):
    rows, df = _rows(spark)
    want = {}
    for g in ("g0", "g1"):
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(grp)})
    got = {r.name: r.rank for r in rank_by_key_within(df, ["g"], "key", ["name"], buckets=8).collect()}
    assert got == want


def test_rank_by_uniform_buckets(spark):
    rows, df = _rows(spark)
    u = (F.col("key") / 10.0)
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1] / 10.0, r[2])))}
    for buckets in (3, 65536):
        ranked = rank_by_buckets(df, uniform_bucket(u, buckets), [u, F.col("name")], "rank")
        assert {r.name: r.rank for r in ranked.collect()} == want


def test_rank_by_key_keeps_null_keys_first(spark):
    rows = [(None, "a"), (2.0, "b"), (None, "c"), (1.0, "d"), (1.0, "e")]
    df = spark.createDataFrame(rows, "key double, name string")
    got = {r.name: r.rank for r in rank_by_key(df, "key", ["name"], buckets=4).collect()}
    assert got == {"a": 1, "c": 2, "d": 3, "e": 4, "b": 5}


def test_bound_bucket_counts_bounds_below(spark):
    import bisect
    rng = random.Random(9)
    for n_bounds in (1, 2, 5, 63, 100):
        bounds = sorted(rng.choice([0.5, rng.random()]) for _ in range(n_bounds))
        keys = [rng.random() for _ in range(50)] + bounds + [0.5, -1.0, 2.0]
        df = spark.createDataFrame([(k, bounds) for k in keys], "key double, bounds array<double>")
        got = [r._rb for r in with_bound_bucket(df, "bounds", F.col("key"), n_bounds).orderBy("key").collect()]
        assert got == [bisect.bisect_left(bounds, k) for k in sorted(keys)]
