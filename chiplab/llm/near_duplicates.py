"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Documents with equal shingle sets form one class, and a class is signed once. Each (coordinate, value) pair of a
signature has a posting list. Two classes whose signatures agree in at least MATCHES coordinates must meet in a list
of the rarest few coordinates of both (the prefix), so only these are merged, and classes with too few shared
coordinates are skipped. Most members of a list meet there by chance, so lists are first split into groups that
chains of similar signatures hold together; a member without company needs no comparison. A group may be very large.
It therefore emits no pairs: its members are all compared with the one whose coordinates are the most common (the
hub), from which they are told apart by the few shingles added and removed. These differences give exact similarities
between members too. Members linked with the hub need no further links among each other; only the others are compared
with all members, in blocks, and each block returns no more links than it has members.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiplab.llm.components import components
from chiplab.llm.store import stored
from chiplab.llm.text import mixed, shingle_sets, slices

COORDINATES = 64
# Signatures of sets with a similarity of 0.8 agree in 51 of 64 coordinates on average, with a standard deviation
# of 3.2: fewer than 34 would be more than five deviations off.
MATCHES = 34
LIST_NODES = 16384
COMPARED_AT_ONCE = 1 << 20
BLOCK_MEMBERS = 2048
GROUP_NODES = 2048
SENT_BYTES = 16 << 20

_SEEDS = mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_FACTORS, _TERMS = _SEEDS[:COORDINATES, None] | np.uint64(1), _SEEDS[COORDINATES:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The upper 32 bits of the minimum of each of 64 hash functions over a set."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[None, start:start + 4096] * _FACTORS + _TERMS).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signature_marks(coordinates: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, by which signatures that differ in most coordinates are told apart."""
    low = (coordinates & 15).astype(np.uint8)
    return low[::2] << 4 | low[1::2]


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part.column("text"), size))
                signed = [signature(s) if len(s) else None for s in sets]
                marks = [None if s is None else signature_marks(s).tobytes() for s in signed]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_digest(s) for s in sets], pa.binary()),
                     pa.array(signed, pa.list_(pa.int32())), pa.array(marks, pa.binary())],
                    names=["doc_id", "row_key", "n_shingles", "print", "coordinates", "marks"])

    return docs.mapInArrow(run, "doc_id long, row_key long, n_shingles long, print binary, coordinates array<int>, "
                                "marks binary")


def _similar(marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether signatures may agree in at least MATCHES coordinates."""
    x = marks[:, a] ^ marks[:, b]
    x |= x >> np.uint64(2)
    differ = (x | x >> np.uint64(1)) & np.uint64(0x1111111111111111)
    return np.bitwise_count(differ).sum(axis=0) <= COORDINATES - MATCHES


def group_heads(lists: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each row the first row of its list that a chain of similar signatures leads to.

    ``lists`` names each row's list, with equal names side by side; ``marks`` has four 64-bit numbers a column. All members are
    compared with the first of their list, and those unlike it with every member.
    """
    rows = np.arange(len(lists))
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[starts, len(lists)])
    first, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    like_first = _similar(marks, rows, first)
    heads = np.where(like_first, first, rows)
    others = rows[~like_first & (size > 2)]
    steps = np.cumsum(size[others]) // COMPARED_AT_ONCE
    for some in np.split(others, np.flatnonzero(np.diff(steps)) + 1):
        n = size[some]
        a, b = np.repeat(some, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[some], n)
        near = _similar(marks, a, b)
        a, b = a[near], b[near]
        while len(a):
            apart = heads[a] != heads[b]
            a, b = a[apart], b[apart]
            np.minimum.at(heads, np.maximum(heads[a], heads[b]), np.minimum(heads[a], heads[b]))
            while (heads[heads] != heads).any():
                heads = heads[heads]
    return heads


def _hubs(prefix: DataFrame) -> DataFrame:
    """(node, hub) for all nodes that have company in a list of ``prefix`` (node, weight, key, marks).

    A very long list is cut into parts, and every two parts meet in a block. The list's heaviest node joins each block, so
    that a large group has the same hub in all of them.
    """
    top = F.struct("weight", (-F.col("node")).alias("least"), "marks")
    lists = prefix.groupBy("key").agg(F.max(top).alias("top"), F.count("*").alias("n")).where("n > 1")
    lists = lists.select("key", "top", F.ceil(F.col("n") / LIST_NODES).alias("parts"))
    every, own = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.pmod(F.xxhash64("node"), F.col("parts"))
    block = lambda i, j: F.xxhash64("key", F.least(i, j), F.greatest(i, j)).alias("list")
    members = prefix.join(lists.select("key", "parts"), "key").withColumn("part", F.explode(every)).select(
        block(own, F.col("part")), "node", "weight", "marks")
    blocks = lists.where("parts > 1").withColumn("i", F.explode(every)).withColumn("j", F.explode(every)).where("i <= j")
    tops = blocks.select(
        block(F.col("i"), F.col("j")), (-F.col("top.least")).alias("node"), "top.weight", "top.marks")
    n_groups = int(prefix.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 16

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["list", "weight", "node"], ascending=[True, False, True])
        nodes = group["node"].to_numpy()
        marks = np.frombuffer(b"".join(group["marks"]), np.uint64).reshape(len(group), -1).T.copy()
        heads = group_heads(group["list"].to_numpy(), marks)
        return pd.DataFrame({"node": nodes, "hub": nodes[heads]}).query("node != hub").drop_duplicates()

    return (members.unionByName(tops).groupBy(F.pmod("list", F.lit(n_groups)).alias("task"))
            .applyInPandas(run, "node long, hub long").distinct())


def _packed(shingles: np.ndarray) -> bytes:
    """Shingle hashes cut to 48 bits, which still tell the shingles of two texts apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(value: bytes | pa.Buffer) -> np.ndarray:
    out = np.zeros((len(value) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(value, np.uint8).reshape(-1, 6)
    return out.view("<u8").reshape(-1)


def _differences(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """How each node's set differs from its hub's, and whether the two are linked.

    One document of each class is read again, and its set is sent once to each of its hubs. A hub with very many nodes
    meets them in several groups of about GROUP_NODES. ``added`` holds packed shingles, ``removed`` one bit for each
    shingle of the hub.
    """
    groups = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_NODES).alias("groups"), (F.count("*") == 1).alias("alone"))
    to = lambda group, leads: F.struct("hub", group.alias("part"), F.lit(leads).alias("leads"), "alone")
    nodes = pairs.join(groups, "hub").select("node", to(F.pmod(F.xxhash64("node"), F.col("groups")), False).alias("to"))
    hubs = groups.select("hub", "alone", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"))
    hubs = hubs.select(F.col("hub").alias("node"), to(F.col("part"), True).alias("to"))
    wanted = nodes.unionByName(hubs).groupBy("node").agg(F.collect_list("to").alias("to")).join(classes, "node")

    def send(batches):
        schema = pa.schema([("hub", pa.int64()), ("part", pa.int64()), ("leads", pa.bool_()), ("alone", pa.bool_()),
                            ("node", pa.int64()), ("shingles", pa.binary())])
        for batch in batches:
            for part in slices(batch):
                rows, held = [], 0
                for shingles, mark, node, targets in zip(shingle_sets(part.column("text"), size), *(
                        part.column(c).to_pylist() for c in ("print", "node", "to"))):
                    if _digest(shingles) != mark:
                        continue  # another text with the same id
                    packed = _packed(shingles)
                    for target in targets:
                        rows.append(target | {"node": node, "shingles": packed})
                        held += len(packed)
                        if held > SENT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def compare(batches):
        schema = pa.schema([("hub", pa.int64()), ("node", pa.int64()), ("n_hub", pa.int64()), ("added", pa.binary()),
                            ("removed", pa.binary()), ("linked", pa.bool_())])
        leader = None
        for batch in batches:
            rows = []
            for hub, leads, alone, node, shingles in zip(*(
                    batch.column(c).to_pylist() for c in ("hub", "leads", "alone", "node")), batch.column("shingles")):
                own = _unpacked(shingles.as_buffer())
                if leads:
                    leader = own
                    continue
                added = np.setdiff1d(own, leader, assume_unique=True)
                removed = np.isin(leader, own, assume_unique=True, invert=True)
                shared = len(own) - len(added)
                # A hub's only node is compared with no other, so its differences aren't kept.
                rows.append({"hub": hub, "node": node, "n_hub": len(leader), "added": b"" if alone else _packed(added),
                             "removed": b"" if alone else np.packbits(removed).tobytes(),
                             "linked": 100 * shared >= percent * (len(leader) + len(added))})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # Stored compressed, so that the shuffles of texts and of sets don't fill the disk at the same time.
    texts = stored(docs.join(wanted.select("row_key", "node", "print", "to"), "row_key").select("node", "print", "text", "to"),
                   "texts")
    sent = texts.mapInArrow(send, "hub long, part long, leads boolean, alone boolean, node long, shingles binary")
    met = sent.repartition("hub", "part").sortWithinPartitions("hub", "part", F.desc("leads"))
    return met.mapInArrow(compare, "hub long, node long, n_hub long, added binary, removed binary, linked boolean")


def _flags(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of several sets as codes from 0 on, with where each set begins and its size."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    return codes, np.cumsum(sizes) - sizes, sizes


def _shared(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, k: int, marks: np.ndarray) -> np.ndarray:
    """How many numbers each set has in common with set ``k``."""
    mine = codes[starts[k]:starts[k] + sizes[k]]
    marks[mine] = 1
    sums = np.r_[0, np.cumsum(marks[codes])]
    marks[mine] = 0
    return sums[starts + sizes] - sums[starts]


def spanning_links(members: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links (node, node) that connect the asking members with all they are linked to, without redundant ones.

    ``members``: one hub's nodes with n_hub, added, removed, linked (to the hub) and asks.
    """
    members = members.drop_duplicates("node").reset_index(drop=True)
    added = _flags([_unpacked(x) for x in members["added"]])
    removed = _flags([np.flatnonzero(np.unpackbits(np.frombuffer(x, np.uint8))) for x in members["removed"]])
    n_hub, nodes = int(members["n_hub"].iloc[0]), members["node"].tolist()
    marks = np.zeros(max(len(added[0]), len(removed[0])) + 1, dtype=np.int32)
    root = np.where(members["linked"], -1, np.arange(len(members)))
    links = []
    for k in np.flatnonzero(members["asks"]).tolist():
        both_lack = _shared(*removed, k, marks)
        either_lacks = removed[2] + removed[2][k] - both_lack
        both_add = _shared(*added, k, marks)
        shared = n_hub - either_lacks + both_add
        union = n_hub - both_lack + added[2] + added[2][k] - both_add
        near = np.flatnonzero(100 * shared >= percent * union)
        for other in np.unique(root[near]).tolist():
            if other != root[k]:
                links.append((nodes[k], nodes[near[root[near] == other][0]]))
                root[root == other] = root[k]
    return links


def _rest(differences: DataFrame, percent: int) -> DataFrame:
    """Links of the nodes that their hub isn't linked with, from comparing them with all nodes of the hub."""
    sizes = (differences.groupBy("hub").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("asking"))
             .where("asking > 0 and n > 1"))
    sizes = sizes.select("hub", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("parts"),
                         F.ceil(F.col("asking") / BLOCK_MEMBERS).alias("asking_parts"))
    rows = differences.join(sizes, "hub")
    deal = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts))
    every = lambda parts: F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)
    block = lambda i, j, asks: F.struct(i.alias("i"), j.alias("j"), F.lit(asks).alias("asks"))
    asking = F.when(~F.col("linked"), F.transform(every("parts"), lambda j: block(deal("asking_parts"), j, True)))
    others = F.transform(every("asking_parts"), lambda i: block(i, deal("parts"), False))
    # An asking node is in its own blocks already.
    others = F.filter(others, lambda x: F.col("linked") | (x["i"] != deal("asking_parts")))
    both = rows.withColumn("block", F.explode(F.concat(F.coalesce(asking, F.array().cast(
        "array<struct<i: bigint, j: bigint, asks: boolean>>")), others))).select("*", "block.*").drop("block")
    # Small hubs share a group, so that there are not as many groups as hubs.
    n_groups = F.lit(differences.sparkSession.conf.get("spark.sql.shuffle.partitions")).cast("long") * 16
    small = (F.col("parts") == 1) & (F.col("asking_parts") == 1)
    both = both.withColumn(
        "task", F.when(small, F.pmod(F.xxhash64("hub"), n_groups)).otherwise(-1 - F.abs(F.xxhash64("hub", "i", "j") / 2)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, members in group.sort_values("asks", ascending=False).groupby(["hub", "i", "j"]):
            links += spanning_links(members, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return both.groupBy("task").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    Two documents are linked if their sets of ``shingle_words``-word shingles share at least ``percent`` % of their
    union; ``component_id`` is the smallest id that links lead to, and ``kept`` marks the row that has it. A text with
    fewer words is one shingle. Null texts and texts without words have the empty set and are linked with nothing.
    Repeated rows are linked with each other; a null id is never a component's name unless all its ids are null.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Rows without an id are found again by their text.
    docs = docs.withColumn("row_key", F.coalesce("doc_id", F.xxhash64("text")))
    sketches = stored(_sketches(docs, shingle_words), "sketches")
    classes = stored(sketches.where("print is not null").groupBy("print")
                     .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"),
                          *(F.first(c).alias(c) for c in ("coordinates", "marks")))
                     .withColumn("node", F.monotonically_increasing_id()), "classes")

    postings = classes.select("node", F.posexplode("coordinates")).select(
        "node", (F.col("pos").cast("long") * F.lit(1 << 32) + F.col("col")).alias("key"))
    common = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = (postings.join(common, "key").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"), F.sum("n").alias("weight"))
              .where(F.size("keys") >= MATCHES))
    prefix = shared.join(classes.select("node", "marks"), "node").select(
        "node", "weight", "marks",
        F.explode(F.slice("keys", F.lit(1), F.size("keys") - MATCHES + 1)["key"]).alias("key"))
    pairs = stored(_hubs(stored(prefix, "prefix")), "pairs")

    differences = stored(_differences(docs, classes, pairs, shingle_words, percent), "differences")
    links = differences.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    found = components(links.unionByName(_rest(differences, percent)))

    named = classes.select("node", "print", "doc_id").join(found, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_print = named.join(names, "component").select("print", "component_id")
    return sketches.join(by_print, "print", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
