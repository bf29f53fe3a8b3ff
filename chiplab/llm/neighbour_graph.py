"""Approximate nearest neighbours with a graph built by NN-descent.

Equal vectors are one node. The graph starts from the nearest nodes within blocks along random directions. In every
round each node introduces its neighbours, in both directions, to each other, and every node keeps the nearest that it
has met, until few lists still change. Queries walk the graph: from their own node and a few others on, they look at the
neighbours of the nearest nodes found, until none of these is left unvisited.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.llm.store import stored
from chiplab.llm.vectors import matrix, unpacked

START_BLOCK = 512
INTRODUCED = 16
ENTRIES = 1024
#: The graph is done once a round replaces less than this share of all neighbours.
SETTLED = 0.1
#: A walk keeps WIDTH nodes up to WIDTH_NODES nodes in the graph, then more by the power WIDTH_GROWTH of their number.
WIDTH, WIDTH_NODES, WIDTH_GROWTH = 300, 50_000, 2 / 3
MERGED_ROWS = 1024
#: Queries whose vectors have so many bytes walk together, as every executor holds these vectors.
QUERY_BYTES = 32 << 20
GRAPH = "node long, near array<long>, distances array<double>"
MERGED = GRAPH + ", fresh int"


def _whole(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with the vector as bytes of doubles; null, zero and non-finite ones are left out."""
    def run(batches):
        for batch in batches:
            values, whole = matrix(batch.column("vector"))
            whole &= values.any(axis=1) & batch.column("vec_id").is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(whole)),
                 pa.array([x.tobytes() for x in values[whole] + 0.0], pa.binary())], names=["vec_id", "vector"])

    return vectors.mapInArrow(run, "vec_id long, vector binary")


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two (stacks of) matrices."""
    return np.maximum(0, (a ** 2).sum(-1)[..., :, None] + (b ** 2).sum(-1)[..., None, :] - 2 * a @ b.swapaxes(-1, -2))


def _start(nodes: DataFrame, degree: int, seed: int) -> DataFrame:
    """Every node with the nearest of its block, where blocks follow each other along a random direction."""
    def project(batches):
        for batch in batches:
            values = unpacked(batch.column("light").to_pylist(), "<f4").astype(np.float64)
            way = np.random.default_rng(seed).normal(size=1 << 14)[:values.shape[1]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((values[:, :len(way)] @ way).astype(float))],
                                             names=[*batch.schema.names, "along"])

    def nearest(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, START_BLOCK):
                part = batch.slice(start, START_BLOCK)
                ids = part.column("node").to_numpy()
                values = unpacked(part.column("light").to_pylist(), "<f4").astype(np.float64)
                far = squared_distances(values, values)
                np.fill_diagonal(far, np.inf)
                best = np.argsort(far, axis=1)[:, :min(degree, len(ids) - 1)]
                yield _lists(ids, [ids[b] for b in best], [f[b] for f, b in zip(far, best)])

    ordered = (nodes.select("node", "light").mapInArrow(project, "node long, light binary, along double")
               .repartitionByRange("along", "node").sortWithinPartitions("along", "node"))
    return ordered.mapInArrow(nearest, GRAPH)


def _lists(ids, near: list, distances: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(near, pa.list_(pa.int64())),
         pa.array([np.asarray(d, np.float64) for d in distances], pa.list_(pa.float64()))],
        names=["node", "near", "distances"])


def _flat_lists(ids: np.ndarray, sizes: np.ndarray, near: np.ndarray, distances: np.ndarray) -> list[pa.Array]:
    """Columns of GRAPH from lists that follow each other."""
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    return [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(near, pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(distances, pa.float64()))]


def _merged(known: DataFrame, met: DataFrame | None, degree: int) -> DataFrame:
    """For every node the nearest of all that its rows name; ``fresh`` counts those that only ``met`` names."""
    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, MERGED_ROWS):
                batch = whole.slice(start, MERGED_ROWS)
                lists = batch.column("near").flatten()
                sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("near")).to_numpy())
                row, ids = np.repeat(row, sizes), lists.flatten().to_numpy()
                far = batch.column("distances").flatten().flatten().to_numpy()
                is_met = np.repeat(batch.column("is_met").flatten().to_numpy(zero_copy_only=False), sizes)
                order = np.lexsort((is_met, ids, row))
                first = np.ones(len(order), dtype=bool)
                first[1:] = (np.diff(row[order]) != 0) | (np.diff(ids[order]) != 0)
                kept = order[first]
                kept = kept[np.lexsort((ids[kept], far[kept], row[kept]))]
                counts = np.bincount(row[kept], minlength=batch.num_rows)
                kept = kept[np.arange(len(kept)) - np.repeat(np.cumsum(counts) - counts, counts) < degree]
                fresh = np.bincount(row[kept], weights=is_met[kept], minlength=batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*_flat_lists(batch.column("node"), np.minimum(counts, degree), ids[kept], far[kept]),
                     pa.array(fresh.astype(np.int32))], names=["node", "near", "distances", "fresh"])

    rows = known.select("node", "near", "distances", F.lit(False).alias("is_met"))
    if met is not None:
        rows = rows.unionByName(met.withColumn("is_met", F.lit(True)))
    return rows.groupBy("node").agg(*[F.collect_list(c).alias(c) for c in ("near", "distances", "is_met")]).mapInArrow(
        run, MERGED)


def _introductions(graph: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    """Neighbours of neighbours: each node's neighbours with the nearest among the others.

    Those that are farther from a node than its whole list are left out, as they would not enter it.
    """
    ahead = graph.select("node", F.posexplode("near").alias("place", "other"))
    # A popular node hears from those nearest to it only, as many as it names itself.
    popular = Window.partitionBy("other").orderBy("place", F.xxhash64("node"), "node")
    back = ahead.withColumn("n", F.row_number().over(popular)).where(F.col("n") <= degree)
    pairs = (ahead.select("node", "other").unionByName(back.select(F.col("other").alias("node"),
                                                                   F.col("node").alias("other"))).distinct())
    reach = F.when(F.size("near") >= degree, F.element_at("distances", -1)).otherwise(float("inf"))
    light = nodes.select("node", "light").join(graph.select("node", reach.cast("double").alias("reach")), "node")
    met = pairs.join(light.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
        *[F.collect_list(c).alias(c) for c in ("other", "light", "reach")])

    def run(batches):
        for batch in batches:
            out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float64)]
            for k in range(batch.num_rows):
                ids = batch.column("other")[k].values.to_numpy()
                if len(ids) < 2:
                    continue
                values = unpacked(batch.column("light")[k].values.to_pylist(), "<f4").astype(np.float64)
                far = squared_distances(values, values)
                np.fill_diagonal(far, np.inf)
                n = min(INTRODUCED, len(ids) - 1)
                best = np.argpartition(far, n - 1, axis=1)[:, :n]
                far = np.take_along_axis(far, best, axis=1)
                near = far < batch.column("reach")[k].values.to_numpy()[:, None]
                for column, x in zip(out, (ids, near.sum(axis=1), ids[best][near], far[near])):
                    column.append(x)
            ids, sizes, near, far = map(np.concatenate, out)
            yield pa.RecordBatch.from_arrays(_flat_lists(ids[sizes > 0], sizes[sizes > 0], near, far),
                                             names=["node", "near", "distances"])

    return met.mapInArrow(run, GRAPH)


def build_graph(nodes: DataFrame, degree: int, rounds: int | None = None, starts: int = 2) -> DataFrame:
    """(node, near, distances, fresh) of (node, light): about the ``degree`` nearest nodes of each node.

    ``light`` are the vectors in single precision over a common scale, so that a very long one leaves the others
    their digits. Without ``rounds`` there are as many as it takes until few neighbours are still replaced.
    """
    graph = _start(nodes, degree, 0)
    for seed in range(1, starts):
        graph = graph.unionByName(_start(nodes, degree, seed))
    graph, done = stored(_merged(graph, None, degree), "graph"), 0
    while rounds is None or done < rounds:
        graph, done = stored(_merged(graph, _introductions(graph, nodes, degree), degree), "graph"), done + 1
        fresh, every = graph.agg(F.sum("fresh"), F.sum(F.size("near"))).first()
        if (fresh or 0) <= SETTLED * (every or 0):
            break
    return graph


def walk_width(n_nodes: int) -> int:
    """How many of the nearest nodes found a walk keeps, so that it finds as much in a larger graph."""
    return round(WIDTH * max(1.0, n_nodes / WIDTH_NODES) ** WIDTH_GROWTH)


def _walk(asked: DataFrame, graph: DataFrame, nodes: DataFrame, width: int, visits: int) -> DataFrame:
    """(start, nodes, distances): the ``width`` nearest nodes found from each node of (start, vector)."""
    context = nodes.sparkSession.sparkContext
    entries = nodes.orderBy(F.xxhash64("node"), "node").limit(ENTRIES).select("node", "vector").toPandas()
    entries = context.broadcast((entries["node"].to_numpy(), entries["vector"].tolist()))
    starts = asked.orderBy("start").toPandas()
    starts = context.broadcast((starts["start"].to_numpy(), starts["vector"].tolist()))
    state_type = "start long, nodes array<long>, distances array<double>, open array<boolean>"

    def best(start, known, known_far, is_open, met, met_far):
        ids, far = np.r_[known, met], np.r_[known_far, met_far]
        is_open = np.r_[is_open, np.ones(len(met), bool)]
        # Nodes already known come first, so that they stay visited.
        _, first = np.unique(ids, return_index=True)
        kept = first[np.lexsort((ids[first], far[first]))][:width]
        return start, ids[kept], far[kept], is_open[kept]

    def states(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.bool_())))],
            names=["start", "nodes", "distances", "open"])

    def enter(batches):
        ids, vectors = entries.value
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                values = unpacked([row["vector"], *vectors])
                far = np.sqrt(((values[1:] - values[0]) ** 2).sum(axis=1))
                rows.append(best(row["start"], [row["start"]], [0.0], [True], ids, far))
            if rows:
                yield states(rows)

    def measure(batches):
        ids, vectors = starts.value
        vectors = unpacked(vectors)
        for whole in batches:
            for first in range(0, whole.num_rows, MERGED_ROWS):
                batch = whole.slice(first, MERGED_ROWS)
                values = unpacked(batch.column("vector").to_pylist())
                size = max(values.shape[1], vectors.shape[1])
                values = np.pad(values, ((0, 0), (0, size - values.shape[1])))
                own = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1]))) if size > vectors.shape[1] else vectors
                asking, sizes = batch.column("starts").flatten(), pc.list_value_length(batch.column("starts")).to_numpy()
                places = np.split(np.searchsorted(ids, asking.to_numpy()), np.cumsum(sizes)[:-1])
                far = [np.sqrt(((own[at] - value) ** 2).sum(axis=1)) for at, value in zip(places, values)]
                yield pa.RecordBatch.from_arrays(
                    [asking, pa.array(np.repeat(batch.column("node").to_numpy(), sizes)), pa.array(np.concatenate(far))],
                    names=["start", "node", "distance"])

    def step(batches):
        for batch in batches:
            rows = [best(*[batch.column(c)[k].values.to_numpy(zero_copy_only=False) if c != "start"
                           else batch.column(c)[k].as_py()
                           for c in ("start", "nodes", "distances", "open", "met", "met_distances")])
                    for k in range(batch.num_rows)]
            if rows:
                yield states(rows)

    state = stored(asked.mapInArrow(enter, state_type), "walk")
    while state.where(F.exists("open", lambda x: x)).limit(1).count():
        ranked = state.withColumn("known", F.arrays_zip("nodes", "open"))
        visited = ranked.select("start", F.explode(F.slice(F.filter("known", lambda x: x["open"]), 1, visits)).alias("x"))
        visited = visited.select("start", F.col("x.nodes").alias("node"))
        met = visited.join(graph.select("node", "near"), "node").select("start", F.explode("near").alias("node"))
        met = met.groupBy("node").agg(F.collect_set("start").alias("starts")).join(nodes.select("node", "vector"), "node")
        met = met.mapInArrow(measure, "start long, node long, distance double").groupBy("start").agg(
            F.collect_list("node").alias("met"), F.collect_list("distance").alias("met_distances"))
        closed = visited.groupBy("start").agg(F.collect_list("node").alias("closed"))
        state = state.join(closed, "start", "left").join(met, "start", "left").select(
            "start", "nodes", "distances",
            F.zip_with("nodes", "open", lambda n, o: o & ~F.coalesce(F.array_contains("closed", n), F.lit(False))).alias("open"),
            F.coalesce("met", F.array().cast("array<long>")).alias("met"),
            F.coalesce("met_distances", F.array().cast("array<double>")).alias("met_distances"))
        state = stored(state.mapInArrow(step, state_type), "walk")
    return state


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 10, width: int | None = None,
                       visits: int | None = None, degree: int = 32, rounds: int | None = None, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for every query, by Euclidean distance.

    ``queries`` is an SQL condition on ``vec_id``; every row is indexed. Ties go to the smaller id. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do null ids; missing components of shorter
    vectors count as 0; a query skips its own id. Other columns are ignored. A wider walk (``width``) finds more;
    by default it widens with the number of vectors, and the graph is refined until it hardly changes.
    """
    whole = stored(_whole(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))),
                   "vectors")
    equal = Window.partitionBy("vector").orderBy("vec_id")
    members = whole.dropDuplicates(["vec_id", "vector"]).withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1)
    members = stored(members.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_set("vec_id"))
                                                   .alias("members")), "members")

    def lighter(batches):
        for batch in batches:
            values = unpacked(batch.column("vector").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x.tobytes() for x in (values / scale).astype("<f4")], pa.binary())],
                names=["node", "vector", "light"])

    def largest(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(np.abs(unpacked(batch.column("vector").to_pylist())).max(initial=0))])], names=["x"])

    scale = members.select("vector").mapInArrow(largest, "x double").agg(F.max("x")).first()[0] or 1.0
    nodes = stored(members.select("node", "vector").mapInArrow(lighter, "node long, vector binary, light binary"), "nodes")
    graph = build_graph(nodes, degree, rounds)
    width = width or walk_width(nodes.count())
    asked = whole.where(queries).select(F.col("vec_id").alias("query_id"), "vector").dropDuplicates(["query_id"])
    asked = stored(asked.join(nodes.select(F.col("node").alias("start"), "vector"), "vector"), "asked")
    starts = asked.select("start", "vector").dropDuplicates(["start"])
    parts = 1 + (starts.agg(F.sum(F.octet_length("vector"))).first()[0] or 0) // QUERY_BYTES
    found = [_walk(starts.where(F.pmod(F.xxhash64("start"), F.lit(parts)) == part), graph, nodes, width,
                   visits or max(1, width // 3)) for part in range(parts)]
    near = reduce(DataFrame.unionByName, found).select(
        "start", F.explode(F.slice(F.arrays_zip("nodes", "distances"), 1, k + 1)).alias("x"))
    near = near.select("start", F.col("x.nodes").alias("node"), F.col("x.distances").alias("score"))
    near = near.join(members.select("node", "members"), "node").join(asked.select("query_id", "start"), "start")
    near = near.select("query_id", "score", F.explode("members").alias("vec_id"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
