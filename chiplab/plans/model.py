"""Jobs that score, step, train and sweep the linear chip classifier, and the
end-to-end evaluation and mapping jobs that start from a stored checkpoint."""

from __future__ import annotations

import datetime as _dt
import hashlib
import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.functions import logits as L
from chiplab.operators import checkpoints, labels, metrics, model, raster
from chiplab.operators import sampling as sampling_ops
from chiplab.plans import common, evaluation, sampling
from chiplab.plans import raster as raster_jobs
from chiplab.session import new_output_dir
from chiplab.sources import store
from chiplab.sources.checkpoints import CheckpointStore
from chiplab.sources.tables import Tables

EXP = "experiment"
# The learning-rate by batch-size grid of the sweep.
SWEEP_LEARNING_RATES = (1e-2, 1e-3, 1e-4, 1e-5)
SWEEP_BATCH_SIZES = (8, 14)


def _features(t: Tables) -> DataFrame:
    """chip_features of every good chip (path, features)."""
    return raster.features(raster_jobs.chips(t))


def best_weights(t: Tables, experiment: str) -> DataFrame:
    """The best checkpoint's weights of one experiment, reading weights of that epoch only.

    The best epoch is found from records read without the weights column; then
    only that epoch's records are read with weights (the filter reaches the scan).
    """
    current = checkpoints.upsert_rows(t.epoch_log.where(F.col(EXP) == experiment).drop("weights"))
    best = checkpoints.best_checkpoints(current).first()
    if best is None:
        return t.spark.createDataFrame([], "weights array<double>")
    rows = t.epoch_log.where((F.col(EXP) == experiment) & (F.col("epoch") == best["best_epoch"]))
    return checkpoints.upsert_rows(rows).where(F.col("weights").isNotNull()).select("weights")


def score_rows(features: DataFrame, weights: DataFrame) -> DataFrame:
    """(path, logits) of every chip under one weight row; no rows when there is none."""
    return model.with_logits(features, weights).select("path", "logits")


def score_chips(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """Logits of every good chip under an experiment's best checkpoint."""
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    return score_rows(_features(t), best_weights(t, config[EXP]))


def gradient_step(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """One gradient-descent update of the linear head from the experiment's resume-point weights."""
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    resume = checkpoints.resume_weights(common.one_experiment(t.experiments, config[EXP]),
                                        checkpoints.upsert_rows(t.epoch_log)).first()
    empty = spark.createDataFrame([], "class_id int, feature_id int, weight double")
    n_classes = len(config["class_names"])
    if resume is None or resume["weights"] is None or len(resume["weights"]) != n_classes * model.WIDTH:
        return empty
    epoch = max(sampling_ops.FIRST_CURRICULUM_EPOCH, resume["last_epoch"] + 1)
    rows = sampling.epoch_rows(t, config, epoch).select(F.col("file_path").alias("path"), "label_id")
    rows = rows.join(_features(t), "path")
    return model.gradient_step(rows, resume["weights"], config["learning_rate"], config["weight_decay"], n_classes)


# ---------------------------------------------------------------------------
# Training


TRAINED_SCHEMA = "experiment string, epoch int, loss_train double, loss_val double, oa_train double, oa_val double"
RECORD_SCHEMA = TRAINED_SCHEMA + ", weights array<double>, saved_at timestamp"


def folder_key(folder: str) -> str:
    return hashlib.md5(folder.encode()).hexdigest()[:10]


def training_base(t: Tables, config: dict) -> DataFrame:
    """Train and val rows of the experiment's target and classes with chip features, stored once."""
    table = common.partition_table(t, config["pred_col"]).where(F.col("split").isin("train", "val"))
    rows = table.select("file_path", "label", "split")
    rows = sampling_ops.number_copies(sampling_ops.encode_by_class_names(rows, list(config["class_names"])))
    feats = _features(t).withColumnRenamed("path", "file_path")
    return common.materialize(rows.join(feats, "file_path"))


def check_classes(t: Tables, config: dict) -> None:
    """Reject configs with an unknown loss, or whose classes repeat or match no cleaned survey label of the target.

    A few of the classes may be missing from the surveys: a small region need not have every species.
    """
    if config.get("loss") not in (None, "cross_entropy", "kl_divergence"):
        raise ValueError(f"experiment {config[EXP]!r} has unknown loss {config['loss']!r}")
    names = list(config["class_names"])
    if len(set(names)) != len(names):
        raise ValueError(f"experiment {config[EXP]!r} repeats a class name")
    known = labels.survey_labels(t.transects, config["pred_col"]).where(F.col("label").isin(names)).limit(1)
    if known.count() == 0:
        raise ValueError(f"experiment {config[EXP]!r}: no survey label of {config['pred_col']!r} is one of its classes")


def has_training_rows(base: DataFrame) -> bool:
    return base.where(F.col("split") == "train").limit(1).count() > 0


def class_weights(priors: DataFrame, epochs: range, n_classes: int) -> dict[int, list[float]]:
    """Curriculum weights of the classes in each epoch; the curriculum counts from FIRST_CURRICULUM_EPOCH."""
    ahead = sampling_ops.FIRST_CURRICULUM_EPOCH - 1
    weights = reduce(DataFrame.unionByName, [sampling_ops.curriculum_weights(priors, e + ahead) for e in epochs])
    found = {(r["epoch"] - ahead, r["label"]): r["weight"] for r in weights.collect()}
    return {e: [found.get((e, i), 0.0) for i in range(n_classes)] for e in epochs}


def train_configs(spark: SparkSession, base: DataFrame, configs: list[dict], cs: CheckpointStore,
                  epochs: int | None = None, shards: int | None = None) -> list[dict]:
    """Train each configuration from its resume point, with a checkpoint of every epoch.

    The training rows are dealt to their shards and stored once, so an epoch shuffles none of them. Its record is
    written before the next one starts: a stopped run repeats only the epoch it was in.

    Configs share the training rows (same target and classes). Each trains from
    ``last_epoch + 1`` of its stored records up to its ``num_epochs``; at most
    ``epochs`` epochs per call when given, so a long run can be advanced in steps.
    A last record without weights is passed over for the newest weights stored.
    ``shards`` defaults to one per ``model.ROWS_PER_SHARD`` training rows.
    """
    names = [c[EXP] for c in configs]
    records = cs.records()
    state = {n: {"epoch": 0, "weights": None} for n in names}
    if records is not None:
        for r in checkpoints.latest_weights(records.where(F.col(EXP).isin(names))).collect():
            state[r[EXP]] = {"epoch": r["last_epoch"], "weights": r["weights"]}
    for c in configs:
        size = len(c["class_names"]) * model.WIDTH
        weights = state[c[EXP]]["weights"]
        if weights is None:
            state[c[EXP]]["weights"] = [0.0] * size
        elif len(weights) != size:
            raise ValueError(f"experiment {c[EXP]!r}: the stored weights are not those of its classes")
    train_rows = base.where(F.col("split") == "train")
    scaling = model.Scaling.fit(train_rows)
    counts = train_rows.groupBy(F.col("label_id").alias("label")).agg(F.count("*").alias("n")).collect()
    n_train = sum(r["n"] for r in counts)
    priors = spark.createDataFrame([(r["label"], r["n"] / n_train) for r in counts], "label int, share double")
    if shards is None:
        shards = model.shard_count(n_train)
    dealt = common.materialize(model.deal(train_rows, shards))
    by_name = {c[EXP]: c for c in configs}
    last = {}
    for n in names:
        goal = by_name[n]["num_epochs"]
        last[n] = goal if epochs is None else min(goal, state[n]["epoch"] + epochs)
    missing = (float("nan"), float("nan"))
    curriculum = {}
    if any(c.get("curriculum") for c in configs):
        todo = range(min(s["epoch"] for s in state.values()) + 1, max(last.values()) + 1)
        curriculum = class_weights(priors, todo, max(len(c["class_names"]) for c in configs)) if todo else {}
    trained = []
    while todo := [n for n in names if state[n]["epoch"] < last[n]]:
        epoch = min(state[n]["epoch"] for n in todo) + 1
        active = [n for n in todo if state[n]["epoch"] == epoch - 1]
        settings = {n: model.Settings(
            state[n]["weights"], len(c["class_names"]), float(c["learning_rate"]), float(c["weight_decay"]),
            int(c["batch_size"]), int(c["seed"]), curriculum[epoch] if c.get("curriculum") else None)
            for n, c in by_name.items() if n in active}
        means = model.train_epoch(dealt, settings, scaling, epoch)
        choices = {(n, i): w for n, mean in means.items()
                   for i, w in enumerate(model.longer_steps(state[n]["weights"], mean, shards))}
        scores = model.split_metrics(base, choices)
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for n in means:
            # Steps that lead to no finite loss are never chosen over one that does.
            losses = {i: scores[(n, i, "train")][0] for name, i in choices if name == n}
            best = min(losses, key=lambda i: (not math.isfinite(losses[i]), losses[i] if math.isfinite(losses[i]) else 0, i))
            (lt, ot), (lv, ov) = (scores.get((n, best, split), missing) for split in ("train", "val"))
            rows.append((n, epoch, lt, lv, ot, ov, choices[(n, best)], now))
            trained.append(dict(zip((EXP, "epoch", "loss_train", "loss_val", "oa_train", "oa_val"), rows[-1])))
            state[n] = {"epoch": epoch, "weights": choices[(n, best)]}
        # An Arrow table becomes part of the plan, so that writing a few records starts no Python worker.
        cs.append(spark.createDataFrame(pa.Table.from_arrays([pa.array(column) for column in zip(*rows)],
                                                             names=checkpoints.LOG_COLUMNS), RECORD_SCHEMA))
    return trained


def default_store(t: Tables, name: str, settings: object = None) -> CheckpointStore:
    """The store that a rerun resumes from: one for each state of the input files and each group of settings."""
    return CheckpointStore(t.spark, common.table_path(
        t.spark, f"{name}-{folder_key(repr((t.folder, t.signature(common.SPLIT_INPUTS), settings)))}"))


def train_classifier(spark: SparkSession, folder: str, experiment: str | None = None, epochs: int | None = None,
                     shards: int | None = None, store_path: str | None = None) -> DataFrame:
    """Train an experiment's linear chip classifier epoch by epoch with checkpoints.

    Training resumes after the experiment's last logged or stored epoch and runs up
    to the configured number of epochs, or for at most ``epochs`` of them; a later
    call continues where one stopped. With one label per row, cross-entropy and KL
    divergence have the same gradient, so both losses train alike. ``shards``
    defaults to one per ``model.ROWS_PER_SHARD`` training rows.
    """
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    cs = CheckpointStore(spark, store_path) if store_path else default_store(t, "training")
    if not cs.has_records():
        cs.store_configs(t.experiments)
    check_classes(t, config)
    cs.upsert(t.epoch_log.where(F.col(EXP) == config[EXP]))
    base = training_base(t, config)
    trained = train_configs(spark, base, [config], cs, epochs, shards) if has_training_rows(base) else []
    return spark.createDataFrame([tuple(r.values()) for r in trained], TRAINED_SCHEMA)


def sweep_configs(base_config: dict, epochs: int) -> list[dict]:
    out = []
    for lr in SWEEP_LEARNING_RATES:
        for bs in SWEEP_BATCH_SIZES:
            c = dict(base_config)
            c.update({EXP: f"{base_config[EXP]}__lr{lr:g}_bs{bs}", "learning_rate": lr, "batch_size": bs,
                      "num_epochs": epochs})
            out.append(c)
    return out


def hyperparameter_sweep(spark: SparkSession, folder: str, experiment: str | None = None, epochs: int = 3,
                         shards: int | None = None, store_path: str | None = None) -> DataFrame:
    """Train the learning-rate by batch-size grid from one base experiment and rank the runs.

    All grid points train together, one Spark job per epoch; each is checkpointed
    as its own experiment, so a rerun resumes instead of starting over.
    """
    t = Tables(spark, folder)
    base_config = common.experiment_config(t, experiment)
    cs = CheckpointStore(spark, store_path) if store_path else default_store(t, "sweep", (base_config, epochs, shards))
    configs = sweep_configs(base_config, epochs)
    check_classes(t, base_config)
    base = training_base(t, base_config)
    grid = spark.createDataFrame([(c[EXP], c["learning_rate"], c["batch_size"]) for c in configs],
                                 "experiment string, learning_rate double, batch_size int")
    cs.store_configs(grid)
    empty = spark.createDataFrame([], "learning_rate double, batch_size int, best_epoch int, best_loss_val double, "
                                      "rank int")
    if not has_training_rows(base):
        return empty
    train_configs(spark, base, configs, cs, None, shards)
    records = cs.records(with_weights=False).join(grid.select(EXP), EXP, "left_semi")
    ranked = checkpoints.sweep_ranking(grid, checkpoints.best_checkpoints(records))
    return ranked.select("learning_rate", "batch_size", "best_epoch", "best_loss_val", "rank")


# ---------------------------------------------------------------------------
# End-to-end jobs from a stored checkpoint


def evaluation_rows(t: Tables, config: dict) -> DataFrame:
    """Test-split rows of the experiment scored with its best checkpoint (prediction rows)."""
    table = common.partition_table(t, config["pred_col"]).where(F.col("split") == "test")
    rows = sampling_ops.encode_by_class_names(table.select("file_path", "label"), list(config["class_names"]))
    scored = score_rows(_features(t), best_weights(t, config[EXP])).withColumnRenamed("path", "file_path")
    joined = rows.join(scored, "file_path")
    names = F.array(*[F.lit(c) for c in config["class_names"]])
    z = F.col("logits")
    return joined.select(
        F.lit(config[EXP]).alias(EXP), F.xxhash64("file_path").alias("score_id"), F.col("file_path").alias("path"),
        F.col("label").alias("true"), F.element_at(names, L.argmax(z) + 1).alias("predicted"),
        L.softmax(z).alias("probs"), names.alias("class_names"))


def evaluate_from_checkpoint(spark: SparkSession, folder: str, experiment: str | None = None,
                             out_path: str | None = None) -> DataFrame:
    """Score the test split with the best checkpoint; write report, matrix and curves; return predictions."""
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    pred = common.materialize(evaluation_rows(t, config))
    out = out_path or new_output_dir(spark, "evaluate_from_checkpoint")
    evaluation.write_evaluation(pred, common.one_experiment(t.experiments, config[EXP]),
                                t.epoch_log.where(F.col(EXP) == config[EXP]), out)
    return pred.select("path", "true", "predicted", "probs")


def map_from_checkpoint(spark: SparkSession, folder: str, experiment: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Score every chip file with the best checkpoint, vote per polygon and write the GeoJSON map.

    Files failing ingest are written to a quarantine folder beside the map.
    """
    t = Tables(spark, folder)
    config = common.experiment_config(t, experiment)
    out = out_path or new_output_dir(spark, "map_from_checkpoint")
    files = common.materialize(raster.features(raster.checked(t.chip_files), keep=("path", "oid", "reason")))
    store.write_version(raster.quarantine(files), f"{out}/quarantine")
    scored = model.with_logits(files.where(F.col("reason").isNull()), best_weights(t, config[EXP]))
    names = F.array(*[F.lit(c) for c in config["class_names"]])
    votes = metrics.vote(scored.select(F.lit(config[EXP]).alias(EXP), "oid",
                                       F.try_element_at(names, L.argmax(F.col("logits")) + 1).alias("predicted")))
    rows = common.materialize(evaluation.map_rows(t, votes, config["pred_col"]))
    evaluation.write_map(rows, f"{out}/map")
    return rows
