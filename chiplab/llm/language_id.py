"""Language identification of whole texts, with spans for mixed-language text.

A word is scored under every language by its letter trigrams. The scripts of its characters narrow the languages
that it can belong to. Viterbi decoding over the words, with a penalty for each change of language, labels spans,
and the language with the most letters labels the text.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chiplab.llm.text import mixed, slices, utf8, word_starts

BUCKETS = 1 << 16
SLICE_BYTES = 1 << 20  # labelling takes about forty times the memory of its texts
UNDETERMINED = "und"
LABELS = "lang_pred string, score double, spans array<struct<start: int, stop: int, lang: string>>"
# First code point of ranges of scripts; letters elsewhere keep the script of the range before them.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B80: "Tamil", 0x0C00: "Telugu",
    0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao", 0x0F00: "Tibetan",
    0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1780: "Khmer", 0x1E00: "Latin",
    0x1F00: "Greek", 0x2C00: "Other", 0x3040: "Kana", 0x3400: "Han", 0xAC00: "Hangul", 0xD7B0: "Other",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_STARTS = np.array(list(SCRIPT_STARTS))
_NUMBERS = np.array([1 + SCRIPTS.index(s) for s in SCRIPT_STARTS.values()], dtype=np.int8)


@lru_cache(maxsize=1)
def script_table() -> np.ndarray:
    """For every code point 0 if it is no letter, else one more than its script's place in SCRIPTS."""
    letters = np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])
    return np.where(letters, _NUMBERS[np.searchsorted(_STARTS, np.arange(0x110000), side="right") - 1], 0)


def letter_scripts(data: np.ndarray) -> np.ndarray:
    """The script number of the letter that begins at each byte of UTF-8 text, 0 where none does."""
    table = script_table()
    out = table[:128][np.minimum(data, 127)] * (data < 128)
    for least, most, mask, size in ((0xC0, 0xE0, 0x1F, 2), (0xE0, 0xF0, 0x0F, 3), (0xF0, 0xF8, 0x07, 4)):
        at = np.flatnonzero((data >= least) & (data < most))
        point = (data[at] & mask).astype(np.int64)
        for k in range(1, size):
            point = point << 6 | data[at + k] & 0x3F
        out[at] = table[point]
    return out


_LETTERS = np.zeros(256, dtype=np.uint64)  # bytes of letters, A-Z as lower case; all others separate
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around each byte; 0 where the byte belongs to no letter."""
    x = _LETTERS[data]
    before, after = np.r_[np.uint64(0), x[:-1]], np.r_[x[1:], np.uint64(0)]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = 0
    after[inner - 1] = 0
    codes = mixed(before << np.uint64(16) | x << np.uint64(8) | after) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return np.where(x > 0, codes, 0).astype(np.int64)


class Model:
    """Trigram scores (bucket, language) and the scripts (script, language) that each language is written in."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = trigrams + 0.5
        logs = np.log(smooth) - np.log(smooth.sum(axis=0))
        logs -= logs.sum(axis=1, keepdims=True) / max(1, len(languages))
        logs[0] = 0
        self.scores = np.ascontiguousarray(logs.T, dtype=np.float32)
        allowed = scripts > 0.01 * scripts.sum(axis=0)
        allowed |= ~allowed.any(axis=1, keepdims=True)
        allowed[0] = True
        self.allowed = allowed


def count_features(docs: DataFrame) -> DataFrame:
    """(lang, feature, n): trigram buckets, and letters by script as negative numbers."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                data, offsets = utf8(part.column("text"))
                owner = np.repeat(np.arange(len(langs)), np.diff(offsets))
                buckets, scripts = trigram_buckets(data, offsets), letter_scripts(data)
                for lang in sorted(set(langs)):
                    mine = (langs == lang)[owner]
                    for counts, sign in ((np.bincount(buckets[mine]), 1), (np.bincount(scripts[mine]), -1)):
                        if len(counts):
                            counts[0] = 0
                            seen = np.flatnonzero(counts)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([lang] * len(seen), pa.string()), pa.array(sign * seen, pa.int64()),
                                 pa.array(counts[seen], pa.int64())], names=["lang", "feature", "n"])

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, feature long, n long")
    return counted.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, rows: int = 20_000) -> Model:
    """A model from the texts of (doc_id, text, lang), where ``lang`` isn't null.

    ``rows`` bounds the sample: of more labelled rows, about so many are taken by a hash of their ids. The counts
    that reach Spark's driver are at most 65,536 for each language.
    """
    labelled = docs.where("lang is not null and text is not null")
    n = labelled.select("lang").count()
    if n > rows:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * rows / n))
    found = count_features(labelled).toPandas()
    languages = sorted(found["lang"].unique())
    place = found["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(dtype=np.int64)
    feature, count = found["feature"].to_numpy(dtype=np.int64), found["n"].to_numpy(dtype=np.float64)
    trigrams, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(SCRIPTS) + 1, len(languages)))
    trigrams[feature[feature > 0], place[feature > 0]] = count[feature > 0]
    scripts[-feature[feature < 0], place[feature < 0]] = count[feature < 0]
    return Model(languages, trigrams, scripts)


def viterbi(scores: np.ndarray, places: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, where changing it between two words of a text costs ``penalty``.

    ``scores``: (word, language); ``places``: where each text's words begin. All texts advance together.
    """
    lengths = np.diff(places)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = places[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left").tolist()
    total = np.zeros((len(order), scores.shape[1]), dtype=np.float64)
    changed, leader = np.zeros(scores.shape, dtype=bool), np.zeros(len(scores), dtype=np.int64)
    rows = np.arange(len(order))
    for t, n in enumerate(alive):
        now, at = total[:n], starts[:n] + t
        top = now.argmax(axis=1)
        leap = (now[rows[:n], top] - penalty)[:, None]
        changed[at], leader[at] = now < leap, top
        np.maximum(now, leap, out=now)
        now += scores[at]
    state, path = total.argmax(axis=1), np.zeros(len(scores), dtype=np.int64)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at, now = starts[:n] + t, state[:n]
        path[at] = now
        state[:n] = np.where(changed[at, now], leader[at], now)
    return path


def label(texts: pa.Array, model: Model, penalty: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(language, share of the letters in it, spans) of each text."""
    data, offsets = utf8(texts)
    starts, n = word_starts(data, offsets), len(texts)
    places = np.searchsorted(starts, offsets)
    if not len(starts) or not model.languages:
        return (pa.array([UNDETERMINED] * n), pa.array(np.zeros(n)),
                pa.array([[]] * n, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]))))
    scripts, buckets = letter_scripts(data), trigram_buckets(data, offsets)
    scores = np.stack([np.add.reduceat(column[buckets], starts) for column in model.scores], axis=1)
    scores[~model.allowed[np.maximum.reduceat(scripts, starts)]] -= 100
    path = viterbi(scores, places, penalty)

    letters = np.add.reduceat((scripts > 0).astype(np.int64), starts)
    owner, k = np.repeat(np.arange(n), np.diff(places)), len(model.languages)
    by_language = np.bincount(owner * k + path, weights=letters, minlength=n * k).reshape(n, k)
    total, best = by_language.sum(axis=1), by_language.argmax(axis=1)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    score = np.divide(by_language[np.arange(n), best], total, out=np.zeros(n), where=total > 0)

    first = np.r_[True, (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])]
    heads = np.flatnonzero(first)
    tails = np.r_[heads[1:], len(path)]
    shift = places[owner[heads]]
    spans = pa.StructArray.from_arrays(
        [pa.array(heads - shift, pa.int32()), pa.array(tails - shift, pa.int32()), pa.array(names[path[heads]], pa.string())],
        names=["start", "stop", "lang"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(heads, places), pa.int32()), spans)
    return pa.array(names[np.where(total > 0, best, k)], pa.string()), pa.array(score), spans


def identify(docs: DataFrame, model: Model, penalty: float = 12.0, id_col: str = "doc_id",
             text_col: str = "text", with_row: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row, from its text alone; ``with_row`` adds the whole input row.

    ``score`` is the share of the letters that stand in words of the predicted language; ``spans`` are runs of words
    (start, stop, lang). A text that is null or has no letter is ``und`` with score 0. Repeated rows are labelled
    each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # A row that is handed on already holds its text.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.struct("*").alias("row") if with_row else F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            if with_row:
                batch = batch.append_column("text", pc.struct_field(batch.column("row"), text_col))
            for part in slices(batch, most=SLICE_BYTES):
                given = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in given], *label(part.column("text"), shared.value, penalty)],
                    names=[*given, "lang_pred", "score", "spans"])

    return rows.mapInArrow(run, StructType(rows.drop("text").schema.fields + StructType.fromDDL(LABELS).fields))


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))
