"""Sharding documents by vector bin packing over bytes, words and rows.

Equal texts form a group that stays together where it can. Every group is a vector of its shares of all bytes, words
and rows. Groups are placed from the largest on, each into the shard where the dot product with the residual capacity
is highest. The few groups that hold a notable share of the data are placed first; what they leave of each shard is
the capacity for the others, which are placed in independent blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiplab.llm.running import with_total_before
from chiplab.llm.store import stored
from chiplab.llm.text import slices, utf8, word_starts

#: A group with more than 1 / (LARGE * shards) of all bytes, words or rows is large: at most 3 * LARGE * shards are.
LARGE = 64
BLOCK_GROUPS = 8192
#: What a share of all bytes, words and rows weighs: sizes matter most.
IMPORTANCE = np.array([1.0, 0.1, 0.1])


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, size, words, text_crc32, group) of each row; a null text has size 1 and the checksum of no bytes."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                columns = [part.column(c) for c in ("doc_id", "size", "text_crc32", "group")]
                counts = np.diff(np.searchsorted(word_starts(data, offsets), offsets))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())],
                                                 names=["doc_id", "size", "text_crc32", "group", "words"])

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text.cast("binary"))).alias("group"), "text",
    ).mapInArrow(run, "doc_id long, size long, text_crc32 long, group long, words long")


def place(vectors: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """The bin of each vector, placed from the largest on where its dot product with the residual is highest.

    ``residual`` (bin, dimension) is reduced in place. A bin that would overflow is taken only if all would.
    """
    bins = np.zeros(len(vectors), dtype=np.int64)
    for k in np.argsort(-vectors.max(axis=1), kind="stable").tolist():
        v = vectors[k]
        gain = residual @ v
        fits = (residual >= v).all(axis=1)
        b = int(np.where(fits, gain, -np.inf).argmax() if fits.any() else (residual - v).min(axis=1).argmax())
        residual[b] -= v
        bins[k] = b
    return bins


def shard(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; the shards' total sizes are near equal.

    ``slot`` numbers a shard's rows from 0 on. A group of equal texts is split only if it holds more than half of a
    shard's share, then evenly over all shards. Null and empty texts are one group; repeated rows are rows like others;
    other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(measured(docs), "measured")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"),
                                              F.count("*").alias("rows")), "groups")
    totals = np.array(groups.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("bytes", "words", "rows")]).first(), float)
    scale = np.maximum(totals, 1)
    share = F.greatest(*[F.col(c) / float(n) for c, n in zip(("bytes", "words", "rows"), scale)])
    groups = groups.withColumn("share", share)

    large = groups.where(F.col("share") > 1 / (LARGE * shards)).orderBy("group").toPandas()
    whole = large[["bytes", "words", "rows"]].to_numpy(float) / scale * IMPORTANCE
    residual = np.tile(IMPORTANCE / shards, (shards, 1))
    # A group too large for one shard is dealt over all of them, or row by row if it has fewer rows than shards.
    parts = np.where(large["share"] > 0.5 / shards, np.minimum(large["rows"], shards), 1).astype(int)
    even = np.repeat(parts == shards, parts)
    residual -= whole[parts == shards].sum(axis=0) / shards
    bins = np.zeros(parts.sum(), dtype=np.int64)
    bins[even] = np.tile(np.arange(shards), int((parts == shards).sum()))
    bins[~even] = place(np.repeat(whole / parts[:, None], parts, axis=0)[~even], residual)
    first = np.cumsum(parts) - parts
    spread = docs.sparkSession.createDataFrame(
        [(int(g), int(n), [int(b) for b in bins[f:f + n]]) for g, n, f in zip(large["group"], parts, first)],
        "group long, parts int, bins array<int>")

    n_blocks = max(1, round(groups.count() / BLOCK_GROUPS))
    room = np.maximum(residual, 0)

    def place_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("group")
        vectors = block[["bytes", "words", "rows"]].to_numpy(float) / scale * IMPORTANCE
        mine = room / np.maximum(room.sum(axis=0), 1e-300) * vectors.sum(axis=0)
        # Blocks number the shards from different ones on, so that leftovers don't add up in one of them.
        turn = int(block["block"].iloc[0]) % shards
        bins = (place(vectors, np.roll(mine, turn, axis=0)) - turn) % shards
        return pd.DataFrame({"group": block["group"], "shard": bins.astype("int32")})

    small = groups.where(F.col("share") <= 1 / (LARGE * shards))
    small = small.withColumn("block", F.pmod(F.xxhash64("group"), F.lit(n_blocks)))
    placed = rows.join(small.groupBy("block").applyInPandas(place_block, "group long, shard int"), "group")
    # Rows of a large group are numbered, so that its parts are exactly even.
    big = rows.join(F.broadcast(spread), "group").withColumns(
        {"one": F.lit(1), "order_id": F.coalesce("doc_id", F.lit(-1))})
    big = with_total_before(big, "group", ["order_id"], "one", "number")
    big = big.withColumn("shard", F.element_at("bins", (F.col("number") % F.col("parts") + 1).cast("int")))

    columns = ["doc_id", "size", "text_crc32", "shard"]
    every = placed.select(columns).unionByName(big.select(columns))
    every = every.withColumns({"one": F.lit(1), "order_id": F.coalesce("doc_id", F.lit(-1))})
    return with_total_before(every, "shard", ["order_id", "text_crc32"], "one", "slot").select(*columns, "slot")
