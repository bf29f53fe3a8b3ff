"""The linear chip classifier: scoring, gradient steps and mini-batch training.

Weights are a row-major (classes x (features + 1)) array; the last column is
the bias. Scoring and single gradient steps are Spark expressions. For training,
rows are dealt to shards once and stored, one partition per shard. In each epoch
a shard takes its rows in the order of the epoch's weighted draw, cuts them into
batches and runs plain SGD over them, without a shuffle; then the shards'
weights are averaged by rows (Zinkevich et al., 2010). With one shard this is
sequential mini-batch SGD. A shard takes fewer steps than one that holds all
rows, so the mean may stop short: longer steps in its direction are tried too,
and the one with the smallest training loss is kept. Band means don't change
when a chip is flipped, so training draws no flips. The shard count follows the
number of training rows, so no task holds more than about ``ROWS_PER_SHARD``
rows however large the data grows. Results depend only on the data, the
configuration and the shard count, never on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiplab.functions import logits as L
from chiplab.functions.hashing import uniform
from chiplab.operators.ranking import uniform_bucket
from chiplab.operators.sampling import ROW_KEYS

N_FEATURES = 4
WIDTH = N_FEATURES + 1
# Training rows one SGD task holds at most, on average: a few hundred MB as numpy.
ROWS_PER_SHARD = 1_000_000


def with_logits(rows: DataFrame, weights: DataFrame, on: str | None = None) -> DataFrame:
    """Adds ``logits`` = W x. ``weights`` holds (``on``, weights); without ``on`` it is one row."""
    if on is None:
        joined = rows.crossJoin(F.broadcast(weights.select("weights")))
    else:
        joined = rows.join(F.broadcast(weights.select(on, "weights")), on)
    return joined.withColumn("logits", L.linear_logits(F.col("weights"), F.col("features"), N_FEATURES))


def gradient_step(rows: DataFrame, weights: list[float], lr: float, wd: float, n_classes: int) -> DataFrame:
    """W' = W - lr (G + wd W) with G = mean over rows of (softmax(W x) - onehot(y)) x^T.

    ``rows`` holds ``features`` and ``label_id``. The mean is an aggregate per
    weight entry, combined map-side.
    """
    w = F.array(*[F.lit(float(v)) for v in weights])
    x = F.concat(F.col("features"), F.array(F.lit(1.0)))
    z = L.linear_logits(w, F.col("features"), N_FEATURES)
    entries = F.sequence(F.lit(0), F.lit(n_classes * WIDTH - 1))
    g = L.let(L.softmax(z), lambda p: F.transform(entries, lambda i: (
        F.element_at(p, F.floor(i / WIDTH).cast("int") + 1)
        - F.when(F.floor(i / WIDTH).cast("int") == F.col("label_id"), F.lit(1.0)).otherwise(F.lit(0.0)))
        * F.element_at(x, (i % WIDTH) + 1)))
    per_entry = rows.select(F.posexplode(g).alias("i", "g")).groupBy("i").agg(F.avg("g").alias("grad"))
    base = F.element_at(w, F.col("i") + 1)
    return per_entry.select(
        (F.floor(F.col("i") / WIDTH)).cast("int").alias("class_id"), (F.col("i") % WIDTH).cast("int").alias("feature_id"),
        (base - F.lit(lr) * (F.col("grad") + F.lit(wd) * base)).alias("weight"))


def shard_count(n_rows: int, rows_per_shard: int = ROWS_PER_SHARD) -> int:
    """Shards for ``n_rows`` training rows: enough that each holds about ``rows_per_shard``."""
    return max(1, -(-int(n_rows) // int(rows_per_shard)))


@dataclass(frozen=True)
class Settings:
    """What an experiment's next epoch starts from: stored weights (for raw features), step sizes, the seed of its
    draws, and the weight of each class in this epoch (None: all alike)."""

    weights: list[float]
    n_classes: int
    learning_rate: float
    weight_decay: float
    batch_size: int
    seed: int
    class_weights: list[float] | None = None


@dataclass(frozen=True)
class Scaling:
    """Centre and spread of each feature. Descent runs on scaled features; stored weights apply to raw ones."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame) -> Scaling:
        values = [F.element_at("features", i + 1) for i in range(N_FEATURES)]
        found = rows.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
        return cls(np.array([v or 0.0 for v in found[:N_FEATURES]]), np.array([v or 1.0 for v in found[N_FEATURES:]]))

    def features(self, x: np.ndarray) -> np.ndarray:
        """Scaled features with a last column of ones for the bias."""
        return np.hstack([(x - self.centre) / self.spread, np.ones((len(x), 1))])

    def from_raw(self, w: np.ndarray) -> np.ndarray:
        return np.hstack([w[:, :-1] * self.spread, w[:, -1:] + w[:, :-1] @ self.centre[:, None]])

    def to_raw(self, w: np.ndarray) -> np.ndarray:
        raw = w[:, :-1] / self.spread
        return np.hstack([raw, w[:, -1:] - raw @ self.centre[:, None]])


def deal(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` dealt to shards at random, a partition for each. Store the result: every epoch reads it."""
    keys = [F.col(k) for k in ROW_KEYS]
    shard = uniform_bucket(uniform(F.lit("shard"), *keys), shards).cast("int")
    return (rows.select(*ROW_KEYS, "label_id", "features", shard.alias("shard")).repartitionById(shards, "shard")
            .sortWithinPartitions(*ROW_KEYS))


SHARD_SCHEMA = "experiment string, shard int, n_rows long, weights array<double>"


def softmax_rows(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def sgd_shard_fn(settings: dict[str, Settings], seeds: list[int], scaling: Scaling):
    """A function for ``mapInPandas``: for each experiment, SGD over one shard's rows in the order of the epoch's draw,
    cut into consecutive batches (the last may be short). Rows of heavier classes tend to come first."""
    def run(batches):
        parts = [(b["shard"].iloc[0], np.vstack(b["features"]), b["label_id"].to_numpy(), np.vstack(b["_u"]))
                 for b in batches if len(b)]
        if not parts:
            return
        x, y, u = (np.concatenate(column) for column in list(zip(*parts))[1:])
        x, out = scaling.features(x), []
        for experiment, s in settings.items():
            w = scaling.from_raw(np.array(s.weights, dtype=np.float64).reshape(s.n_classes, WIDTH))
            drawn = -np.log(u[:, seeds.index(s.seed)])
            if s.class_weights is not None:
                # A class may weigh so little that its weight is zero: its rows come last.
                drawn /= np.maximum(np.array(s.class_weights)[y], np.finfo(float).tiny)
            # Rows come in the order of their keys, which decides between equal random numbers.
            order = np.argsort(drawn, kind="stable")
            for batch in np.split(order, np.arange(s.batch_size, len(order), s.batch_size)):
                p = softmax_rows(x[batch] @ w.T)
                p[np.arange(len(batch)), y[batch]] -= 1.0
                w = w - s.learning_rate * (p.T @ x[batch] / len(batch) + s.weight_decay * w)
            out.append((experiment, int(parts[0][0]), len(x), scaling.to_raw(w).reshape(-1).tolist()))
        yield pd.DataFrame(out, columns=["experiment", "shard", "n_rows", "weights"])
    return run


def train_epoch(dealt: DataFrame, settings: dict[str, Settings], scaling: Scaling, epoch: int) -> dict[str, np.ndarray]:
    """One epoch for every experiment in ``settings`` over stored rows of ``deal``: the shards' mean weights."""
    seeds = sorted({s.seed for s in settings.values()})
    keys = [F.col(k) for k in ROW_KEYS]
    draws = F.array(*[uniform(F.lit(seed), F.lit(epoch), *keys) for seed in seeds])
    found = dealt.select("shard", "label_id", "features", draws.alias("_u")).mapInPandas(
        sgd_shard_fn(settings, seeds, scaling), SHARD_SCHEMA)
    merged: dict[str, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.experiment, r.shard)):
        merged.setdefault(r.experiment, []).append((r.n_rows, np.array(r.weights)))
    return {name: sum(n * w for n, w in parts) / sum(n for n, _ in parts) for name, parts in merged.items()}


def longer_steps(start: list[float], mean: np.ndarray, shards: int) -> list[list[float]]:
    """``mean`` and the points 2, 4, ... up to ``shards`` times as far from ``start``. All steps of an epoch in a row
    would go at most about ``shards`` times as far as each shard does."""
    factors = [1]
    while factors[-1] < shards:
        factors.append(min(2 * factors[-1], shards))
    return [(np.array(start) + f * (mean - np.array(start))).tolist() if f > 1 else mean.tolist() for f in factors]


def split_metrics(rows: DataFrame, weights: dict[tuple[str, int], list[float]]) -> dict:
    """Mean cross-entropy and accuracy per (experiment, choice, split), all from one pass over ``rows``.

    ``weights`` holds those of each (experiment, choice).
    """
    def run(batches):
        for pdf in batches:
            out = []
            for split, part in pdf.groupby("split"):
                x = np.hstack([np.vstack(part["features"]), np.ones((len(part), 1))])
                y, each = part["label_id"].to_numpy(), np.arange(len(part))
                for (experiment, choice), w in weights.items():
                    z = x @ np.reshape(w, (-1, WIDTH)).T
                    z -= z.max(axis=1, keepdims=True)
                    loss = np.log(np.exp(z).sum(axis=1)) - z[each, y]
                    out.append((experiment, choice, split, len(part), loss.sum(), (z.argmax(axis=1) == y).sum()))
            yield pd.DataFrame(out, columns=["experiment", "choice", "split", "n", "loss", "right"])

    sums = rows.select("split", "label_id", "features").mapInPandas(
        run, "experiment string, choice int, split string, n long, loss double, right long")
    means = sums.groupBy("experiment", "choice", "split").agg(
        (F.sum("loss") / F.sum("n")).alias("loss"), (F.sum("right") / F.sum("n")).alias("oa"))
    return {(r.experiment, r.choice, r.split): (r.loss, r.oa) for r in means.collect()}
