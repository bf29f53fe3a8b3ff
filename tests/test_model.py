import hashlib
from collections import Counter

import numpy as np
import pytest

from chiplab.operators import model
from chiplab.plans import common
from chiplab.plans import model as model_jobs
from chiplab.plans import raster as raster_jobs
from chiplab.sources.tables import Tables
from tests.test_raster import _good_chips


def _softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def test_score_chips_matches_numpy(spark, sf):
    t = Tables(spark, sf)
    config = common.experiment_config(t)
    w = np.array(model_jobs.best_weights(t, config["experiment"]).first()["weights"]).reshape(-1, 5)
    got = {r.path: np.array(r.logits) for r in model_jobs.score_chips(spark, sf).collect()}
    chips = _good_chips(sf)
    assert set(got) == set(chips)
    for path, arr in chips.items():
        x = np.append(arr.reshape(4, -1).mean(axis=1) / 255.0, 1.0)
        np.testing.assert_allclose(got[path], w @ x, rtol=1e-9, atol=1e-12)


def test_gradient_step_matches_numpy(spark):
    rng = np.random.default_rng(3)
    feats = rng.random((40, 4))
    labels = rng.integers(0, 3, 40)
    w = rng.normal(size=15)
    rows = spark.createDataFrame([(f.tolist(), int(y)) for f, y in zip(feats, labels)], "features array<double>, label_id int")
    got = {(r.class_id, r.feature_id): r.weight for r in model.gradient_step(rows, w.tolist(), 0.1, 0.01, 3).collect()}
    x = np.hstack([feats, np.ones((40, 1))])
    p = _softmax(x @ w.reshape(3, 5).T)
    p[np.arange(40), labels] -= 1
    want = w.reshape(3, 5) - 0.1 * (p.T @ x / 40 + 0.01 * w.reshape(3, 5))
    assert len(got) == 15
    for (c, j), v in got.items():
        assert v == pytest.approx(want[c, j], abs=1e-12)


def _toy_rows(spark, n=60, separable=True):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        y = i % 3
        f = rng.random(4) * 0.1
        if separable:
            f[y] += 0.9
        rows.append((f"/toy/{i}.npy", f"c{y}", 1, y, "train" if i % 4 else "val", f.tolist()))
    return spark.createDataFrame(rows, "file_path string, label string, copy int, label_id int, split string, "
                                       "features array<double>")


def _uniform(*keys):
    digest = hashlib.md5("|".join(map(str, keys)).encode()).hexdigest()
    return (int(digest[:8], 16) + 0.5) / 2 ** 32


def _sgd(rows, train, lr, batch_size, class_weights=(1.0, 1.0, 1.0)):
    """Epoch 1 from zero weights over ``rows`` in draw order, features scaled by all of ``train``; raw weights."""
    every = np.array([r.features for r in train])
    centre, spread = every.mean(axis=0), every.std(axis=0)
    rows = sorted(rows, key=lambda r: -np.log(_uniform(5, 1, r.file_path, r.label, r.copy)) / class_weights[r.label_id])
    w = np.zeros((3, 5))
    for i in range(0, len(rows), batch_size):
        batch = rows[i:i + batch_size]
        x = np.array([[*((np.array(r.features) - centre) / spread), 1.0] for r in batch])
        p = _softmax(x @ w.T)
        p[np.arange(len(batch)), [r.label_id for r in batch]] -= 1
        w = w - lr * (p.T @ x / len(batch))
    return np.column_stack([w[:, :4] / spread, w[:, 4] - w[:, :4] @ (centre / spread)])


def _config(name, **kw):
    c = {"experiment": name, "class_names": ["c0", "c1", "c2"], "learning_rate": 0.5, "weight_decay": 0.0,
         "batch_size": 1000, "seed": 5, "num_epochs": 4}
    c.update(kw)
    return c


def _noisy_rows(spark, n):
    # Made-up band means of three classes that overlap.
    rng = np.random.default_rng(8)
    y = rng.choice(3, n)
    x = np.eye(3, 4)[y] * 0.3 + rng.normal(size=(n, 4)) * 0.2
    rows = [(f"{i}.npy", f"c{k}", 1, int(k), "train" if i % 4 else "val", f.tolist()) for i, (k, f) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, _toy_rows(spark).schema).checkpoint()


def test_unknown_classes_and_losses_are_rejected(spark, sf):
    t = Tables(spark, sf)
    config = common.experiment_config(t)
    model_jobs.check_classes(t, config)
    for wrong in ({"class_names": ["Quercus nulla", "Salix nulla"]}, {"loss": "hinge"},
                  {"class_names": config["class_names"][:1] * 2}):
        with pytest.raises(ValueError):
            model_jobs.check_classes(t, config | wrong)


def test_shard_count_grows_with_rows():
    assert model.shard_count(0) == 1
    assert model.shard_count(10, rows_per_shard=10) == 1
    assert model.shard_count(11, rows_per_shard=10) == 2
    assert model.shard_count(10 ** 9) == 10 ** 9 // model.ROWS_PER_SHARD


def test_sweep_ranks_grid(spark, sf, tmp_path):
    out = model_jobs.hyperparameter_sweep(spark, sf, epochs=2, store_path=str(tmp_path / "sweep")).collect()
    assert len(out) == 8
    assert sorted(r["rank"] for r in out) == list(range(1, 9))
    assert {(r.learning_rate, r.batch_size) for r in out} == {(lr, bs) for lr in (1e-2, 1e-3, 1e-4, 1e-5) for bs in (8, 14)}
    for r in out:
        if r.learning_rate <= 1e-3:
            assert np.isfinite(r.best_loss_val)


def test_map_votes_on_every_scored_chip(spark, sf, tmp_path):
    config = common.experiment_config(Tables(spark, sf))
    votes = {}
    for r in model_jobs.score_chips(spark, sf).collect():
        polygon = int(r.path.rsplit("_oid", 1)[1].removesuffix(".npy"))
        votes.setdefault(polygon, Counter())[config["class_names"][int(np.argmax(r.logits))]] += 1
    want = {oid: min(c, key=lambda name: (-c[name], name)) for oid, c in votes.items()}
    rows = model_jobs.map_from_checkpoint(spark, sf, out_path=str(tmp_path / "out")).collect()
    got = {r.oid: r.predicted for r in rows if r.predicted is not None}
    assert got and got == {oid: want[oid] for oid in got}
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("path", "reason").collect()
    assert sorted(rejected) == sorted(raster_jobs.chip_quarantine(spark, sf).collect())
