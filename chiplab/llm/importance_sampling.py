"""Importance resampling: draws the documents whose word usage is closest to that of target texts.

An untrained regular-expression split finds the words of ASCII-lowered text. Runs of neighbouring words, as pairs of
offsets, are hashed into a histogram of buckets, once for all documents and once for the target. A bucket's gain is the
logarithm of how much more frequent it is in the target; a document's weight is the mean gain of its runs. Gumbel noise
from a hash of the document's id then turns the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiplab.llm.running import with_total_before
from chiplab.llm.store import stored
from chiplab.llm.text import slices

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PART_CHARACTERS = 1 << 18  # longer texts are split in parts, as the splitter needs many times a text's memory
SLICE_BYTES = 1 << 20
LONG_RUN = 64
_CRC = np.array([zlib.crc32(bytes([255 ^ x])) ^ 0xFF000000 for x in range(256)], dtype=np.uint32)


@lru_cache(maxsize=1)
def _splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(SEPARATORS), "removed")


def _parts(text: str) -> Iterator[str]:
    """A text in parts of bounded length that end where a word does."""
    start = 0
    while len(text) - start > PART_CHARACTERS:
        end = re.compile(SEPARATORS).search(text, start + PART_CHARACTERS)
        if end is None:
            break
        yield text[start:end.start()]
        start = end.end()
    yield text[start:]


def words(text: str) -> list[str]:
    """The words of a lowered text."""
    return [word for part in _parts(text) for word, _ in _splitter().pre_tokenize_str(part)]


def crc32(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The CRC-32 of data[start:stop] for each pair of offsets; all pairs advance together, the very long ones alone."""
    sizes = stops - starts
    out = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    order = np.argsort(-sizes, kind="stable")
    long = np.searchsorted(-sizes[order], -LONG_RUN)
    for i in order[:long].tolist():
        out[i] = zlib.crc32(data[starts[i]:stops[i]]) ^ 0xFFFFFFFF
    order = order[long:]
    at, state, active = starts[order], out[order], -sizes[order]
    for k in range(LONG_RUN + 1):
        n = np.searchsorted(active, -k)
        if not n:
            break
        now = state[:n]
        state[:n] = _CRC[(now ^ data[at[:n] + k]) & np.uint32(255)] ^ now >> np.uint32(8)
    out[order] = state
    return out ^ np.uint32(0xFFFFFFFF)


def run_buckets(texts: list[str], most_words: int, buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """(number of words, buckets of all runs of 1 to ``most_words`` words) of each lowered text."""
    found = [words(t) for t in texts]
    counts = np.array([len(x) for x in found], dtype=np.int64)
    data = np.frombuffer(" ".join([w for x in found for w in x]).encode(), np.uint8)
    stops = np.r_[np.flatnonzero(data == 32), len(data)][:counts.sum()]
    starts = np.r_[0, stops[:-1] + 1][:len(stops)]
    owner, ends = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts)
    owners, hashes = [], []
    for k in range(most_words):
        first = np.flatnonzero(np.arange(len(starts)) + k < ends[owner])
        owners.append(owner[first])
        hashes.append(crc32(data, starts[first], stops[first + k]) % np.uint32(buckets))
    owners, hashes = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owners, kind="stable")
    return counts, np.split(hashes[order], np.cumsum(np.bincount(owners, minlength=len(texts)))[:-1])


def features(texts: DataFrame, most_words: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, runs binary) of (doc_id, text): the bucket of every run as little-endian 32-bit numbers."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                lowered = pc.ascii_lower(pc.fill_null(part.column("text"), "")).to_pylist()
                counts, runs = run_buckets(lowered, most_words, buckets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.array([x.astype("<u4").tobytes() for x in runs], pa.binary())],
                    names=["doc_id", "n_words", "runs"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, runs binary")


def histogram(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; Spark's driver gets one number for each bucket."""
    def run(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for x in batch.column("runs"):
                total += np.bincount(np.frombuffer(x.as_buffer(), "<u4"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = runs.select("runs").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[counted["bucket"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    n = len(source)
    above, below = (target + 1.0) * (source.sum() + n), (source + 1.0) * (target.sum() + n)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``.

    Drawn are the highest scores among documents of at least ``least_words`` words, ``percent`` % of them rounded down;
    ``rank`` numbers them from 1 and is null for all others. Equal scores go to the smaller id. Null and empty texts have no
    features and the weight 0. Repeated rows take part each; a null id counts as an empty one and comes last among equals.
    Without target texts, documents of frequent words weigh less. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(features(docs, most_words, buckets), "word-runs")
    wanted = features(target.select(F.lit(None).cast("long").alias("doc_id"), F.col(text_col).alias("text")), most_words, buckets)
    shared = docs.sparkSession.sparkContext.broadcast(gains(histogram(found, buckets), histogram(wanted, buckets)))

    def weigh(batches):
        for batch in batches:
            runs = [shared.value[np.frombuffer(x.as_buffer(), "<u4")] for x in batch.column("runs")]
            sizes = np.array([len(x) for x in runs], dtype=np.int64)
            sums = np.array([x.sum() for x in runs], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    weighed = found.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= least_words).alias("long_enough"))
    drawn = found.where(F.col("n_words") >= least_words).count() * percent // 100
    ordered = scored.withColumns({"falling": -F.col("score"), "known_id": F.coalesce("doc_id", F.lit((1 << 63) - 1)),
                                  "one": F.lit(1)})
    ranked = with_total_before(ordered, "long_enough", ["falling", "known_id"], "one", "ahead")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("long_enough") & (F.col("ahead") < drawn), F.col("ahead") + 1).alias("rank"))
