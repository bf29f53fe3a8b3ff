"""Exact search for the largest inner products, in buckets of vectors of similar length.

Vectors are sorted by length and cut into buckets. The longest vectors give every query a first lower bound for its
k-th best product. In any other bucket that bound becomes a cosine threshold: above 1 the bucket is skipped; if it is
high, one coordinate rules vectors out by the angle that they must have to its axis; if it is low, only their length
does. What remains is verified with whole products, those of many queries in one matrix product where only length counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.llm.store import stored
from chiplab.llm.vectors import matrix, unpacked

#: Vectors in a bucket and in a block of queries. Each pair of them carries copies of both, so large blocks save copies.
BUCKET = 4096
#: Queries that are multiplied with a bucket at once.
QUERY_PART = 64
#: Picking vectors for one query pays up to this share of a bucket; beyond it, products of many queries at once cost less.
PICKED_SHARE = 1 / 8
SLACK = 1e-9
BLOCK = "number long, longest double, width int, ids binary, components binary"


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, components, length): floor(scale * x) of every component of the whole vectors."""
    def run(batches):
        for batch in batches:
            values, whole = matrix(batch.column("vector"))
            whole &= batch.column("vec_id").is_valid().to_numpy(zero_copy_only=False)
            numbers = np.floor(scale * values[whole])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(whole)),
                 pa.array([x.tobytes() for x in numbers.astype("<i8")], pa.binary()),
                 pa.array(np.sqrt((numbers ** 2).sum(axis=1)))], names=["vec_id", "components", "length"])

    return vectors.mapInArrow(run, "vec_id long, components binary, length double")


def whole_type(longest: float) -> str:
    """The narrowest type of whole numbers that holds every component of vectors up to this length."""
    return "<i2" if longest < 2 ** 15 else "<i4" if longest < 2 ** 31 else "<i8"


def _blocks(numbers: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors, in the order of the partitions and of the rows in them."""
    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                rows = unpacked(part.column("components").to_pylist(), "<i8")
                longest = max(part.column("length").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([longest]), pa.array([rows.shape[1]], pa.int32()),
                     pa.array([part.column("vec_id").to_numpy().astype("<i8").tobytes()], pa.binary()),
                     pa.array([rows.astype(whole_type(longest)).tobytes()], pa.binary())],
                    names=["number", "longest", "width", "ids", "components"])
                number += 1

    return numbers.select("vec_id", "components", "length").mapInArrow(run, BLOCK)


def exact_type(largest: float) -> type:
    """The smallest type that keeps sums of products of whole numbers exact, if no vectors' product exceeds ``largest``.

    No part of such a sum exceeds the product of both lengths, whatever the order of adding.
    """
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


class Vectors:
    """The vectors of one block, as numbers of type ``kind``, with lengths; as wide as the ``other`` side, if that is wider."""

    def __init__(self, ids: bytes, components: bytes, longest: float, width: int, other: int, kind: type):
        self.ids = np.frombuffer(ids, "<i8")
        whole = np.frombuffer(components, whole_type(longest)).reshape(len(self.ids), width)
        self.numbers = np.zeros((len(self.ids), max(width, other, 1)), kind)
        self.numbers[:, :width] = whole
        self.lengths = np.sqrt(np.einsum("ij,ij->i", whole, whole, dtype=np.float64))


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of batches, copied one at a time, since a pair of blocks can take several MB."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def both_sides(row: dict) -> tuple[Vectors, Vectors]:
    """The bucket and the queries of a pair of blocks."""
    kind = exact_type(max(1.0, row["longest"]) * max(1.0, row["query_longest"]) * (1 + SLACK))
    return (Vectors(row["ids"], row["components"], row["longest"], row["width"], row["query_width"], kind),
            Vectors(row["query_ids"], row["query_components"], row["query_longest"], row["query_width"], row["width"], kind))


def kth_products(queries: Vectors, bucket: Vectors, k: int) -> np.ndarray:
    """Every query's ``k``-th best product with the other vectors of a bucket, or -inf if it has fewer."""
    out = np.full(len(queries.ids), -np.inf)
    for start in range(0, len(out) if len(bucket.ids) >= k else 0, QUERY_PART):
        part = slice(start, start + QUERY_PART)
        products = (queries.numbers[part] @ bucket.numbers.T).astype(np.float64)
        products[queries.ids[part, None] == bucket.ids] = -np.inf
        out[part] = np.partition(products, -k, axis=1)[:, -k]
    return out


def best_in_bucket(queries: Vectors, bounds: np.ndarray, bucket: Vectors, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query ids, ids, products) of every query's best ``k`` in a bucket, a few queries at a time; ties to smaller ids.

    Products are at least as large as the query's bound. The bucket's vectors are sorted from the longest to the shortest.
    """
    def best(rows: np.ndarray, places: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
        good = (products >= bounds[rows]) & (bucket.ids[places] != queries.ids[rows])
        rows, ids, products = rows[good], bucket.ids[places[good]], products[good]
        order = np.lexsort((ids, -products, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[rank < k]
        return queries.ids[rows[order]], ids[order], products[order].astype(np.int64)

    lengths = np.maximum(queries.lengths, 1e-300)
    needed = np.where(bounds > 0, bounds / lengths, 0)
    reach = np.searchsorted(-bucket.lengths * (1 + SLACK), -needed, side="right")

    # Angles between a query and its main axis, and between the query and vectors that meet its bound.
    axes = np.abs(queries.numbers).argmax(axis=1)
    main = queries.numbers[np.arange(len(axes)), axes] / lengths
    angles = np.arccos(np.minimum(1, np.abs(main)))
    spreads = np.arccos(np.minimum(1, needed / max(bucket.lengths[0], 1e-300)))
    together = reach > 0
    for row in np.flatnonzero(together & (angles + spreads < np.pi / 2)):
        along = np.sign(main[row]) * bucket.numbers[:reach[row], axes[row]] / np.maximum(bucket.lengths[:reach[row]], 1e-300)
        places = np.flatnonzero((along >= np.cos(angles[row] + spreads[row]) - SLACK)
                                & (along <= np.cos(max(0, angles[row] - spreads[row])) + SLACK))
        if len(places) <= PICKED_SHARE * reach[row]:
            together[row] = False
            yield best(np.full(len(places), row), places, bucket.numbers[places] @ queries.numbers[row])

    rows = np.flatnonzero(together)
    rows = rows[np.argsort(reach[rows])]
    for start in range(0, len(rows), QUERY_PART):
        part = rows[start:start + QUERY_PART]
        products = queries.numbers[part] @ bucket.numbers[:reach[part[-1]]].T
        # Finding places in the flat array takes a third of the time that np.nonzero takes in two dimensions.
        found, places = np.unravel_index(np.flatnonzero(products >= bounds[part, None]), products.shape)
        yield best(part[found], places, products[found, places])


def top_products(vectors: DataFrame, queries: str, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of every query with all other vectors.

    ``queries`` is an SQL condition on ``vec_id``. Components count as floor(scale * x), so products are exact whole
    numbers, which must fit a long. Ties go to the smaller id. Vectors that are null or hold null or non-finite
    components take no part, nor do null ids; missing components of shorter vectors count as 0; a query skips all rows
    with its own id. Repeated rows count once. Other columns are ignored.
    """
    chosen = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    numbers = stored(whole_numbers(chosen.dropDuplicates(), scale), "whole-numbers")
    # The id among the sort keys spreads vectors of equal length over several buckets.
    buckets = stored(_blocks(numbers.repartitionByRange(F.desc("length"), "vec_id")
                             .sortWithinPartitions(F.desc("length"), "vec_id"), BUCKET), "buckets")
    asked = stored(_blocks(numbers.where(queries).dropDuplicates(["vec_id"]), BUCKET), "query-blocks")
    asked = asked.select(*[F.col(c).alias(f"query_{c}") for c in asked.columns])

    def bounds(batches):
        for row in one_by_one(batches):
            bucket, found = both_sides(row)
            lows = kth_products(found, bucket, k)
            reach = np.where(lows > 0, lows / np.maximum(found.lengths, 1e-300), 0).min()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["query_number"]]), pa.array([lows.tobytes()], pa.binary()), pa.array([float(reach)])],
                names=["query_number", "bounds", "reach"])

    def search(batches):
        for row in one_by_one(batches):
            bucket, found = both_sides(row)
            out = list(best_in_bucket(found, np.frombuffer(row["bounds"]), bucket, k))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    # One bucket of bounded size against all blocks of queries, then these against the buckets within their reach.
    longest = F.broadcast(buckets.orderBy("number").limit(1))
    low = stored(asked.crossJoin(longest).mapInArrow(bounds, "query_number long, bounds binary, reach double"), "bounds")
    asked = asked.join(low, "query_number")
    pairs = buckets.join(asked, F.col("reach") <= F.col("longest") * (1 + SLACK)).repartition("number", "query_number")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
