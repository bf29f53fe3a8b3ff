"""Shared building blocks of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.operators import catalog, labels, split
from chiplab.session import shared_dir
from chiplab.sources.tables import Tables


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a job's output table under the shared folder."""
    return f"{shared_dir(spark)}/chiplab-tables/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    Used for small intermediates that later steps read several times; a lost
    executor re-reads the checkpoint files rather than recomputing the chain.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def labelled(t: Tables, target: str = "dom_overstory") -> DataFrame:
    return catalog.labelled_chips(t.chip_paths(), t.draws, labels.survey_labels(t.transects, target))


# Splits already computed in this process, keyed by application, table folder,
# input file metadata and split parameters. Many jobs start from the same split;
# its stored (checkpointed) units and assignment are reused while the input
# tables are unchanged, and recomputed as soon as one is rewritten.
SPLIT_INPUTS = ("chip_files", "draws", "transects")
_splits: dict = {}


def split_of(rows: DataFrame, excluded=split.DEFAULT_EXCLUDED) -> tuple[DataFrame, DataFrame]:
    """(numbered units, split assignment) of labelled rows."""
    units = split.number_strata(materialize(split.unit_table(rows)))
    return units, materialize(split.stratified_split(units, excluded, materialize=materialize))


def split_units(t: Tables, target: str = "dom_overstory", excluded=split.DEFAULT_EXCLUDED):
    """(labelled rows, numbered units, split assignment) for one target."""
    key = (t.spark.sparkContext.applicationId, shared_dir(t.spark), t.folder, target, tuple(excluded or ()),
           t.signature(SPLIT_INPUTS))
    if key not in _splits:
        rows = labelled(t, target)
        _splits[key] = rows, *split_of(rows, excluded)
    return _splits[key]


def partition_table(t: Tables, target: str = "dom_overstory", excluded=split.DEFAULT_EXCLUDED) -> DataFrame:
    """The labelled, split chip table, built lazily from the raw tables."""
    rows, _, assignment = split_units(t, target, excluded)
    return split.partition_rows(rows, assignment)


def experiment_name(experiments: DataFrame, experiment: str | None = None) -> str | None:
    """The given name, or the first experiment name in binary order (one aggregate over the config table)."""
    if experiment is not None:
        return experiment
    return experiments.agg(F.min("experiment")).first()[0]


def one_experiment(experiments: DataFrame, experiment: str | None = None) -> DataFrame:
    """One experiments row: the named one, or the first name in binary order.

    The name is resolved first, so the filter is a literal that reaches the scans
    of every table filtered by experiment.
    """
    return experiments.where(F.col("experiment") == F.lit(experiment_name(experiments, experiment)))


def experiment_config(t: Tables, experiment: str | None = None) -> dict:
    """The configuration row of one experiment as a dict (a single small row)."""
    row = one_experiment(t.experiments, experiment).first()
    if row is None:
        raise ValueError(f"unknown experiment {experiment!r}")
    config = row.asDict()
    if config["pred_col"] not in labels.TARGETS:
        raise ValueError(f"experiment {config['experiment']!r} has unknown target {config['pred_col']!r}")
    if not config["class_names"]:
        raise ValueError(f"experiment {config['experiment']!r} has no classes")
    return config
