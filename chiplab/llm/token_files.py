"""Token ids in files of word-aligned Simple-8b code, in ascending document order.

A file is a Parquet file whose rows are segments of whole documents. ``payload`` holds 64-bit words: the top
four bits select how many ids of which width share the other 60 bits. Selector 15 is an escape: the next word
is one raw 64-bit number. Ids are coded in blocks of 240, each starting on a word of its own; ``blocks`` has the
first word of every block, so all blocks decode side by side.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.llm.encoding import broadcast_tokenizer, encoder
from chiplab.llm.text import slices
from chiplab.session import new_output_dir

BLOCK = 240
ESCAPE = 15
# How many ids a word holds and how many bits each has, by selector from 0 on.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 64])

SEGMENT = "shard int, doc_ids array<long>, lengths array<int>, first long, blocks binary, payload binary"


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, first word of each block) for unsigned numbers below 2^64."""
    n_blocks = -(-len(values) // BLOCK)
    table = np.zeros((n_blocks, 2 * BLOCK), dtype=np.uint64)  # zeros behind a block let its last word run over
    padded = np.zeros(n_blocks * BLOCK, dtype=np.uint64)
    padded[:len(values)] = values
    table[:, :BLOCK] = padded.reshape(n_blocks, BLOCK)
    # The largest width among the 1, 2, 4, ... ids from each place on; any other number of ids is covered by two of these.
    widest = [np.frexp(table.astype(np.float64))[1].astype(np.uint8)]
    while 2 << len(widest) <= 2 * BLOCK:
        half = 1 << len(widest) - 1
        widest.append(np.maximum(widest[-1][:, :-half], widest[-1][:, half:]))
    # For every place the first selector, the one with most ids, whose width holds all the ids from there on.
    choice = np.full((n_blocks, BLOCK), ESCAPE, dtype=np.uint8)
    for s in range(ESCAPE - 1, -1, -1):
        k = int(COUNTS[s]).bit_length() - 1
        rest = COUNTS[s] - (1 << k)
        choice[np.maximum(widest[k][:, :BLOCK], widest[k][:, rest:rest + BLOCK]) <= WIDTHS[s]] = s
    at, lengths = np.zeros(n_blocks, dtype=np.int64), np.full(n_blocks, BLOCK)
    if n_blocks:
        lengths[-1] = len(values) - (n_blocks - 1) * BLOCK
    rows, places, picked, order = [], [], [], []
    active = np.arange(n_blocks)
    step = 0
    while len(active):
        s = choice[active, at[active]].astype(np.int64)
        rows.append(active)
        places.append(at[active])
        picked.append(s)
        order.append(np.full(len(active), step))
        at[active] += COUNTS[s]
        active = active[at[active] < lengths[active]]
        step += 1
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows, places, picked, order = map(np.concatenate, (rows, places, picked, order))
    by = np.lexsort((order, rows))
    rows, places, picked = rows[by], places[by], picked[by]
    taken = 1 + (picked == ESCAPE)
    ends = np.cumsum(taken)
    spots = ends - taken
    words = np.zeros(ends[-1], dtype=np.uint64)
    words[spots] = picked.astype(np.uint64) << np.uint64(60)
    flat, base = table.reshape(-1), rows * 2 * BLOCK + places
    for s in range(2, ESCAPE):
        mine = picked == s
        for k in range(COUNTS[s] if mine.any() else 0):
            words[spots[mine]] |= flat[base[mine] + k] << np.uint64(k * WIDTHS[s])
    raw = picked == ESCAPE
    words[spots[raw] + 1] = flat[base[raw]]
    return words, spots[np.r_[True, rows[1:] != rows[:-1]]]


def decode(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode`` gave ``words`` and ``blocks`` for; all blocks advance together."""
    table = np.zeros((len(blocks), 2 * BLOCK), dtype=np.uint64)
    flat = table.reshape(-1)
    lengths = np.full(len(blocks), BLOCK)
    if len(blocks):
        lengths[-1] = n - (len(blocks) - 1) * BLOCK
    at, word, active = np.zeros(len(blocks), dtype=np.int64), blocks.astype(np.int64), np.arange(len(blocks))
    while len(active):
        value = words[word[active]]
        picked = (value >> np.uint64(60)).astype(np.int64)
        base = active * 2 * BLOCK + at[active]
        for s in np.unique(picked).tolist():
            mine = picked == s
            if s == ESCAPE:
                flat[base[mine]] = words[word[active[mine]] + 1]
            elif s > 1:
                k = np.arange(COUNTS[s])
                shifts, mask = (k * WIDTHS[s]).astype(np.uint64), np.uint64((1 << int(WIDTHS[s])) - 1)
                flat[base[mine][:, None] + k] = value[mine][:, None] >> shifts & mask
        at[active] += COUNTS[picked]
        word[active] += 1 + (picked == ESCAPE)
        active = active[at[active] < lengths[active]]
    return table[:, :BLOCK].reshape(-1)[:n]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every row's whole text, append ``end_id`` and write all ids to files under ``path`` in id order.

    Null and empty texts are the end id alone. Repeated rows are written each; rows with equal ids follow in
    order of their texts, null ids come first. Other columns are ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext

        shard, first = TaskContext.get().partitionId(), 0
        encode_texts = encoder(definition.value).encode
        for batch in batches:
            for part in slices(batch):
                ids = [x + end for x in encode_texts([t or "" for t in part.column("text").to_pylist()])]
                words, blocks = encode(np.frombuffer(b"".join(ids), "<u4"))
                lengths = [len(x) // 4 for x in ids]
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "doc_ids": part.column("doc_id").to_pylist(), "lengths": lengths, "first": first,
                      "blocks": blocks.astype("<u4").tobytes(), "payload": words.astype("<u8").tobytes()}],
                    schema=pa.schema([("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                                      ("lengths", pa.list_(pa.int32())), ("first", pa.int64()),
                                      ("blocks", pa.binary()), ("payload", pa.binary())]))
                first += sum(lengths)

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, SEGMENT).write.option("compression", "zstd").parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids binary) of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit numbers.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row per file: few enough for one task and for every executor.
    shards = segments.groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ids = decode(np.frombuffer(row["payload"], "<u8"), np.frombuffer(row["blocks"], "<u4"),
                             int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                parts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths + row["before"] + row["first"]),
                     pa.array(lengths), pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                     pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return (segments.join(F.broadcast(shards), "shard")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))


def token_file_digest(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the token files to the shared folder, read them back and drop the ids themselves."""
    path = new_output_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, path, end_id)
    return read_token_files(docs.sparkSession, path).drop("ids")
