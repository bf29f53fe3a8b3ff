"""chiplab: a PySpark engine for mapping drainage vegetation from aerial image chips.

The package turns polygons, field surveys, a scene catalog, raw chip files and
training records into Spark DataFrames: it plans and cuts chips, labels and
splits them, trains and applies a linear chip classifier, evaluates it and rolls
chip predictions up into a polygon map.

Layout:
    functions/  Column-level helpers (names, hashing, logits, pixels, geometry).
    sources/    Readers and writers (tables, GeoJSON, chip files, checkpoints, reports).
    operators/  DataFrame-to-DataFrame steps (labels, split, sampling, metrics, ...).
    plans/      Whole jobs over a table folder, one function per named query.
    streaming/  Incremental chip ingest with Structured Streaming.
"""

__version__ = "0.1.0"
