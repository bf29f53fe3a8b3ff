"""Logit-vector functions as Spark Column expressions (no Python in the task).

All take ``array<double>`` columns. Exponentials are taken after subtracting
the row maximum, so very large logits cannot overflow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas in ``body`` use it for every element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def logsumexp(z: Column) -> Column:
    return let(F.array_max(z), lambda m: m + F.log(_sum(F.transform(z, lambda x: F.exp(x - m)))))


def softmax(z: Column) -> Column:
    powers = let(F.array_max(z), lambda m: F.transform(z, lambda x: F.exp(x - m)))
    return let(powers, lambda e: let(_sum(e), lambda total: F.transform(e, lambda x: x / total)))


def log_softmax(z: Column) -> Column:
    return let(logsumexp(z), lambda lse: F.transform(z, lambda x: x - lse))


def argmax(z: Column) -> Column:
    """0-based index of the largest value, the smallest index on ties."""
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def cross_entropy(z: Column, label_id: Column) -> Column:
    """log(sum_j exp(z_j)) - z[label_id]."""
    return logsumexp(z) - F.element_at(z, label_id + 1)


def kl_divergence(z: Column, target: Column) -> Column:
    """sum_c t_c (log t_c - log softmax(z)_c), with 0 log 0 = 0."""
    return let(logsumexp(z), lambda lse: _sum(F.zip_with(
        target, z, lambda t, x: F.when(t > 0, t * (F.log(t) - (x - lse))).otherwise(F.lit(0.0)))))


def linear_logits(weights: Column, features: Column, n_features: int) -> Column:
    """W x for a row-major (classes x (n_features + 1)) weight array; the last column is the bias."""
    width = n_features + 1
    x = F.concat(features, F.array(F.lit(1.0)))
    n_classes = (F.size(weights) / F.lit(width)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n_classes - 1),
        lambda c: F.aggregate(F.sequence(F.lit(0), F.lit(width - 1)), F.lit(0.0),
                              lambda acc, j: acc + F.element_at(weights, c * width + j + 1) * F.element_at(x, j + 1)))
