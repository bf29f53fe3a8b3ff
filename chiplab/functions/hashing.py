"""Reproducible uniform numbers from keys, independent of partitioning and order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed, *keys: Column) -> Column:
    """u in (0, 1): (first 8 hex digits of md5('seed|k1|k2...') as an integer + 0.5) / 2^32.

    Equal arguments give equal numbers on any engine that has md5, so a split or
    a shuffle can be recomputed and checked anywhere.
    """
    text = F.concat_ws("|", F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string"),
                       *[k.cast("string") for k in keys])
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
