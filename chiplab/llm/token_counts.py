"""Token counts of whole texts under a byte-level BPE vocabulary, by merging ragged NumPy arrays.

Distinct pieces of text become one flat array of symbols with a start per piece. In each step every
piece merges all places of its own lowest-ranked pair at once; a piece with no mergeable pair left is
done and its surviving symbols are its token count.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chiplab.llm.encoding import CUT, broadcast_tokenizer
from chiplab.llm.text import slices, utf8

KEPT_PIECES = 1_200_000
# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies write for each byte: printable Latin-1 characters stand for
    themselves, the other bytes follow in order from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class RaggedCounter:
    """Counts tokens with the merges of a byte-level BPE tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, before = parsed["model"], parsed.get("pre_tokenizer") or {}
        if (model.get("type") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or parsed.get("normalizer") or model.get("ignore_merges") or not before.get("use_regex", True)):
            raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or added space")
        ids = model["vocab"]
        self.byte_ids = np.array([ids[c] for c in byte_symbols()], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        specials = [x["content"] for x in parsed.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.kept: dict[str, int] = {}

    def survivors(self, pieces: list[str]) -> np.ndarray:
        """Token count of each piece."""
        data, offsets = utf8(pa.array(pieces, pa.string()))
        counts = np.diff(offsets)
        symbols, owner = self.byte_ids[data], np.repeat(np.arange(len(pieces)), counts)
        none = len(self.merged)
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            rank = np.r_[rank, none]
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.r_[heads, len(symbols)]))
            hit = (rank == lowest) & (rank < none)
            # A run of overlapping hits (the same symbol repeated) merges at every second place, from the left.
            places = np.arange(len(hit))
            run = places - np.maximum.accumulate(np.where(hit, -1, places))
            hit &= run % 2 == 1
            symbols = np.where(hit, self.merged[np.minimum(rank, none - 1)], symbols)
            keep = ~np.r_[False, hit[:-1]] & (lowest < none)
            counts -= np.bincount(owner[np.flatnonzero(hit)], minlength=len(counts))
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Token count of each whole text; special strings inside texts count as one token each."""
        known, cut = self.kept, []
        extra = [0] * len(texts)
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                extra[i] = len(parts) - 1
            found = []
            for part in parts:
                if part:
                    head, *rest = CUT.split(part)
                    found.append(" " + head)  # the others never begin with a space
                    found += rest
            cut.append(found)
        new = [x for x in set().union(*cut) if x not in known]
        split = [PIECES.findall(x[1:] if x[0] == " " else " " + x) for x in new]
        flat = list({p for parts in split for p in parts})
        sizes = dict(zip(flat, self.survivors(flat).tolist()))
        known.update(zip(new, [sum(map(sizes.__getitem__, parts)) for parts in split]))
        out = [n + sum(map(known.__getitem__, parts)) for n, parts in zip(extra, cut)]
        if len(known) > KEPT_PIECES:
            for x in new:
                del known[x]
        return out


@lru_cache(maxsize=2)
def counter(definition: str) -> RaggedCounter:
    """One counter per tokenizer and Python worker, so that later tasks reuse its pieces."""
    return RaggedCounter(definition)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row, in one pass without a shuffle.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. Counts are those of the whole text without added
    tokens. A null or empty text has 0 bytes and 0 tokens; repeated rows are counted each; other columns are ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def run(batches):
        count = counter(definition.value).count
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                tokens = pa.array(count([t or "" for t in texts.to_pylist()]), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(utf8(texts)[1]), pa.int64()), tokens,
                     pa.array(tokens.to_numpy() > limit, pa.bool_())],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text").mapInArrow(run, SCHEMA)
