"""Incremental chip ingest: new chip files are validated and appended exactly once.

The source is a folder that receives either listing files (Parquet with the
columns path, modification_time, length, content) or the chip files
themselves (``binaryFile``). Paths are deduplicated in the streaming state
store, so a file touched again later is not ingested twice. That state holds
every path ever ingested, so the stream keeps it in RocksDB (on local disk of
each executor, backed up to the checkpoint folder) rather than on the JVM heap. Each micro-batch
is computed once and written, chips and rejected files together, into its own
``batch=<id>`` folder with overwrite: after a stop
or a crash the replayed batch rewrites the same folder, so no file is lost or
repeated. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chiplab.functions.pixels import CHIP_SHAPE
from chiplab.operators import raster

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
FILES_SCHEMA = ("path string, scene_id string, oid bigint, cid bigint, year int, pixels binary, all_masked boolean, "
                "batch bigint, reason string")
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def source_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                  path_glob: str | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "binaryFile":
        if path_glob:
            reader = reader.option("pathGlobFilter", path_glob)
        raw = reader.load(source)
        return raw.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    return reader.schema(LISTING_SCHEMA).load(source)


def batch_writer(sink: str, shape=CHIP_SHAPE):
    def write(batch: DataFrame, batch_id: int) -> None:
        files = raster.checked(batch, shape)
        files.write.mode("overwrite").partitionBy("reason").parquet(f"{sink}/batch={batch_id}")
    return write


def start_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 shape=CHIP_SHAPE, path_glob: str | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after the files present now."""
    files = source_stream(spark, source, fmt, max_files_per_trigger, path_glob).dropDuplicates(["path"])
    writer = files.writeStream.foreachBatch(batch_writer(sink, shape)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # The provider is fixed when the query starts (and kept in its checkpoint);
    # the session setting is restored afterwards so other queries are unaffected.
    previous = spark.conf.get(STATE_PROVIDER_CONF, None)
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_PROVIDER_CONF)
        else:
            spark.conf.set(STATE_PROVIDER_CONF, previous)


def read_files(spark: SparkSession, sink: str) -> DataFrame:
    """All files seen, as checked chips with their rejection reason."""
    return spark.read.schema(FILES_SCHEMA).parquet(sink)


def read_chips(spark: SparkSession, sink: str) -> DataFrame:
    """All ingested chips (one row per good file)."""
    return raster.good_chips(read_files(spark, sink))


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return raster.quarantine(read_files(spark, sink))
