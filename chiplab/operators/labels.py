"""Cleaning raw field surveys into polygon labels.

The survey app exports one record per visit. Records marked for a redo or
answered "not applicable" are rejected; "other" answers are resolved to the
free-text species; a variety is merged into its species.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection rules: (flag column, surveyed field, case-sensitive substring).
# "Mulligan" in the notes marks a survey to redo; "/a" and "/A" mark
# not-applicable answers ("n/a", "N/A").
FLAG_RULES = (
    ("mulligan", "notes", "Mulligan"),
    ("point_na", "point_1_other", "/a"),
    ("overstory_na", "dom_overstory", "/A"),
)

# Whole-value synonyms of the overstory answer: variety -> species.
SPECIES_SYNONYMS = {"Pinus ponderosa var. scopulorum": "Pinus ponderosa"}

TARGETS = ("dom_overstory", "draw_type")


def flag(column: str, needle: str) -> Column:
    """Case-sensitive substring test; a null field never flags."""
    return F.coalesce(F.col(column).contains(needle), F.lit(False))


def any_flag(rules=FLAG_RULES) -> Column:
    out = F.lit(False)
    for _, column, needle in rules:
        out = out | flag(column, needle)
    return out


def resolve_other(value: Column, fallback: Column) -> Column:
    """Where the answer is exactly 'other', take the free-text column (which may be null)."""
    return F.when(value == F.lit("other"), fallback).otherwise(value)


def merge_synonyms(value: Column, mapping: dict[str, str] = SPECIES_SYNONYMS) -> Column:
    """Whole-value replacement; other values, nulls included, pass through."""
    out = value
    for old, new in mapping.items():
        out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
    return out


def species(dom: Column, other: Column, mapping: dict[str, str] = SPECIES_SYNONYMS) -> Column:
    return merge_synonyms(resolve_other(dom, other), mapping)


def resolve_species(transects: DataFrame) -> DataFrame:
    """Every record with its resolved overstory species (no filtering)."""
    return transects.select(
        F.col("feature_seq").cast("bigint").alias("feature_seq"),
        species(F.col("dom_overstory"), F.col("overstory_other")).alias("species"),
    )


def flagged_surveys(transects: DataFrame, rules=FLAG_RULES) -> DataFrame:
    """Quarantine report: records rejected by at least one rule, with each rule's outcome."""
    flags = [flag(column, needle).alias(name) for name, column, needle in rules]
    return (transects.select(F.col("feature_seq").cast("bigint").alias("feature_seq"),
                             F.col("draw").cast("double").alias("draw"), *flags)
            .where(F.greatest(*[F.col(name) for name, _, _ in rules])))


def target_label(target: str) -> Column:
    if target not in TARGETS:
        raise ValueError(f"unknown target column {target!r}; expected one of {TARGETS}")
    if target == "dom_overstory":
        return species(F.col("dom_overstory"), F.col("overstory_other"))
    return F.col(target)


def survey_labels(transects: DataFrame, target: str = "dom_overstory", rules=FLAG_RULES) -> DataFrame:
    """One (polygon, label) row per usable survey record; repeat records stay separate rows.

    Labels are kept as entered: no trimming or case folding.
    """
    label = target_label(target)
    return (transects
            .where(~any_flag(rules) & F.col("draw").isNotNull())
            .select(F.col("feature_seq").cast("bigint").alias("feature_seq"),
                    F.col("draw").cast("bigint").alias("draw"),
                    label.alias("label"))
            .where(F.col("label").isNotNull()))
