"""Scoring texts with a word n-gram model, as a weighted automaton with failure arcs.

States are the last word read, or the root. A state has an arc for each word that followed it in training; for any
other word a failure arc leads to the root, which has an arc for every word. Each arc adds a log-probability. The
weight of failing is a probability too, and texts differ in how well pairs of words predict them. So a text is read
once with several such weights side by side, and its probability is the mean over all of them.

The counts never meet in one place. Texts are held in blocks. Each block asks for the total counts of its distinct
words and word pairs by hash range; each range sums the blocks' own counts and answers every block in the order in
which it asked. Both sides are bounded by the sizes of a block and of a range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiplab.llm.store import stored
from chiplab.llm.text import mixed, slices, utf8, words

BLOCK_BYTES = 16 << 20
RANGE_TOKENS = 1 << 21
KEY_BYTES = 6
#: Probability of reading on in a state instead of failing, one column of weights for each.
STAY = np.array([0.0, 0.02, 0.1, 0.3, 0.6, 0.9, 0.99])
_END = mixed(np.array([0x656E64], dtype=np.uint64))
_PAIR = np.uint64(0xD1342543DE82EF95)

BLOCK = "block long, doc_ids array<long>, train array<boolean>, lengths array<int>, vocabulary binary, codes binary"


def _packed(x: np.ndarray) -> bytes:
    return pa.compress(x.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts as codes of their distinct words; every text ends with the end token."""
    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, most=BLOCK_BYTES):
                hashes, lengths = [], []
                for piece in slices(part):
                    found, places = words(*utf8(piece.column("text")))
                    hashes.append(np.insert(found, places[1:], _END[0]))
                    lengths.append(np.diff(places) + 1)
                vocabulary, codes = np.unique(np.concatenate(hashes), return_inverse=True)
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "doc_ids": part.column("doc_id").to_pylist(),
                    "train": part.column("train").to_pylist(), "lengths": np.concatenate(lengths).tolist(),
                    "vocabulary": vocabulary.tobytes(), "codes": _packed(codes.astype("<u4"))}],
                    schema=pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                      ("train", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
                                      ("vocabulary", pa.binary()), ("codes", pa.binary())]))
                number += 1

    return docs.mapInArrow(run, BLOCK)


class Block:
    """One block's words, word pairs and their ranges, always derived in the same order."""

    def __init__(self, row: dict, range_bits: int):
        self.doc_ids, self.train = row["doc_ids"], np.array(row["train"], dtype=bool)
        self.lengths = np.array(row["lengths"], dtype=np.int64)
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.words = _unpacked(row["codes"], "<u4", int(self.lengths.sum())).astype(np.int64)
        first = np.zeros(len(self.words), dtype=bool)
        first[np.cumsum(self.lengths) - self.lengths] = True
        # A text starts in the state that the end token of another leads to.
        end = int(np.searchsorted(vocabulary, _END[0]))
        self.states = np.where(first, end, np.r_[end, self.words[:-1]])
        pairs, self.arcs = np.unique(self.states * len(vocabulary) + self.words, return_inverse=True)
        keys = np.r_[vocabulary, mixed(vocabulary[pairs // len(vocabulary)] * _PAIR + vocabulary[pairs % len(vocabulary)])]
        self.is_word = np.arange(len(keys)) < len(vocabulary)
        ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
        self.keys, self.n_words = keys, len(vocabulary)
        # Words and pairs never share a range.
        self.ranges = 2 * ranges + ~self.is_word
        self.order = np.lexsort((keys, self.ranges))

    def own_counts(self) -> np.ndarray:
        """Counts of the block's words and pairs in its training texts."""
        used = np.repeat(self.train, self.lengths)
        return np.r_[np.bincount(self.words[used], minlength=self.n_words),
                     np.bincount(self.arcs[used], minlength=len(self.keys) - self.n_words)]


def _requests(blocks: DataFrame, range_bits: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(batch.slice(k, 1).to_pylist()[0], range_bits)
                counts = block.own_counts()[block.order].astype("<u4")
                ranges, starts = np.unique(block.ranges[block.order], return_index=True)
                # The range has the upper bits, so that a part of the others tells keys apart.
                keys = (block.keys[block.order] << np.uint64(range_bits)) >> np.uint64(8 * (8 - KEY_BYTES))
                short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                for number, a, b in zip(ranges.tolist(), starts, np.r_[starts[1:], len(keys)]):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("block").slice(k, 1), pa.array([number]), pa.array([int(b - a)]),
                         pa.array([short[a:b].tobytes()], pa.binary()), pa.array([_packed(counts[a:b])], pa.binary())],
                        names=["block", "range", "n", "keys", "counts"])

    return blocks.mapInArrow(run, "block long, range long, n long, keys binary, counts binary")


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts for one range, for each block in the order of its keys, with the range's own sums."""
    raw = np.frombuffer(b"".join(asked["keys"]), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(raw), 8), dtype=np.uint8)
    keys[:, :KEY_BYTES] = raw
    _, at = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    counts = np.concatenate([_unpacked(c, "<u4", n) for c, n in zip(asked["counts"], asked["n"])])
    totals = np.bincount(at, weights=counts).astype("<i8")
    ends = np.cumsum(asked["n"].to_numpy())
    answers = np.split(totals[at], ends[:-1])
    return pd.DataFrame({"block": asked["block"], "range": asked["range"], "n": asked["n"],
                         "totals": [_packed(a) for a in answers], "known": (totals > 0).sum(), "tokens": totals.sum()})


def _scores(block: Block, answers: pd.DataFrame, tokens: int, known: int) -> pd.DataFrame:
    """The walk of every text of a block through the automaton."""
    answers = answers.sort_values("range")
    totals = np.empty(len(block.keys), dtype=np.int64)
    totals[block.order] = np.concatenate([_unpacked(t, "<i8", n) for t, n in zip(answers["totals"], answers["n"])])
    word_counts, pair_counts = totals[:block.n_words], totals[block.n_words:]
    root = (word_counts + 1) / (tokens + known + 1)
    # The state read before a word is the word before it: the walk visits them from left to right.
    followed = np.divide(pair_counts[block.arcs], word_counts[block.states], out=np.zeros(len(block.words)),
                         where=word_counts[block.states] > 0)
    at_root = root[block.words]
    seen = word_counts[block.states] > 0
    starts = np.cumsum(block.lengths) - block.lengths
    walks = np.stack([np.add.reduceat(np.log10(np.where(seen, stay * followed + (1 - stay) * at_root, at_root)), starts)
                      for stay in STAY], axis=1)
    best = walks.max(axis=1)
    return pd.DataFrame({
        "doc_id": pd.array(block.doc_ids, dtype="Int64"), "held_out": ~block.train, "n_tokens": block.lengths,
        "n_known": np.add.reduceat((word_counts[block.words] > 0).astype(np.int64), starts), "train_tokens": tokens,
        "base_score": np.add.reduceat(np.log10(at_root), starts),
        "score": best + np.log10(np.mean(10.0 ** (walks - best[:, None]), axis=1))})


def score(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``train`` is a boolean SQL expression: the model learns from the texts where it holds. ``base_score`` is the
    log10 probability of a text by single words, ``score`` that by the whole model. Null and empty texts are the end
    token alone; repeated rows count and are scored each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.expr(train), F.lit(False)).alias("train"),
                       F.col(text_col).alias("text"))
    blocks = stored(word_blocks(rows), "word-blocks")
    n = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    range_bits = max(0, int(n // RANGE_TOKENS).bit_length())
    asked = _requests(blocks, range_bits)
    answers = stored(asked.groupBy("range").applyInPandas(
        _answer, "block long, range long, n long, totals binary, known long, tokens long"), "answers")
    sums = (answers.where("range % 2 = 0").groupBy("range").agg(F.first("tokens").alias("t"), F.first("known").alias("k"))
            .agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first())

    def walk(block: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        return _scores(Block(block.iloc[0].to_dict(), range_bits), totals, *sums)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        walk, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
              "score double")
