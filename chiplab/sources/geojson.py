"""GeoJSON features as line-delimited text: one Feature object per line.

Line-delimited files split across tasks on read, unlike one large
FeatureCollection. Geometry coordinates are carried as raw JSON text, so
Polygon and MultiPolygon rows share one schema and no precision is lost.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEOMETRY = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])


def geometry_json(geometry: Column) -> Column:
    """A GeoJSON geometry object, or JSON null for a null geometry."""
    head = F.regexp_replace(F.to_json(F.struct(geometry.getField("type").alias("type"))), "}$", "")
    body = F.concat(head, F.lit(',"coordinates":'), F.coalesce(geometry.getField("coordinates"), F.lit("null")), F.lit("}"))
    return F.when(geometry.isNull(), F.lit("null")).otherwise(body)


def feature_lines(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One GeoJSON Feature per row: every other column becomes a property (nulls kept)."""
    props = [c for c in df.columns if c != geometry]
    properties = F.to_json(F.struct(*[F.col(c) for c in props]), {"ignoreNullFields": "false"})
    line = F.concat(F.lit('{"type":"Feature","properties":'), properties,
                    F.lit(',"geometry":'), geometry_json(F.col(geometry)), F.lit("}"))
    return df.select(line.alias("value"))


def write_features(df: DataFrame, path: str, geometry: str = "geometry") -> str:
    feature_lines(df, geometry).write.mode("errorifexists").text(path)
    return path


def write_feature_collections(df: DataFrame, path: str, geometry: str = "geometry") -> str:
    """Write the rows as FeatureCollection documents, one in each part file, as desktop mapping programs read them."""
    def run(batches):
        separator = '{"type":"FeatureCollection","features":['
        for batch in batches:
            lines = batch.column("value").to_pylist()
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array([separator + lines[0], *["," + x for x in lines[1:]]])], names=["value"])
                separator = ","
        yield pa.RecordBatch.from_arrays([pa.array(["]}" if separator == "," else separator + "]}"])], names=["value"])

    feature_lines(df, geometry).mapInArrow(run, "value string").write.mode("errorifexists").text(path)
    return path


def _feature_schema(properties: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("type", T.StringType()), T.StructField("properties", properties),
                         T.StructField("geometry", GEOMETRY)])


def _flattened(features: DataFrame, properties: T.StructType) -> DataFrame:
    return features.select(*[F.col("properties").getField(f.name).alias(f.name) for f in properties.fields], "geometry")


def read_features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """Features read back with a declared schema: properties flattened, geometry kept as a struct."""
    return _flattened(spark.read.schema(_feature_schema(properties)).json(path), properties)


def read_feature_collections(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """The features of FeatureCollection files, as ``read_features`` gives them.

    A file is one JSON document, which one task reads: split very large collections into several files, or write them
    line by line.
    """
    schema = T.StructType([T.StructField("features", T.ArrayType(_feature_schema(properties)))])
    collections = spark.read.schema(schema).option("multiLine", True).json(path)
    return _flattened(collections.select(F.inline("features")), properties)
