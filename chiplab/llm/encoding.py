"""Exact token ids of the ``tokenizers`` library, at less cost.

Plain byte-level BPE, whose ids follow the order of its merges, is the model that ``tiktoken`` runs faster. It also runs
BPE with word ends: a zero byte after each word stands for its end, and merging it with the word's last byte comes first. Other
tokenizers that split a text before every space that a visible character follows give the same ids for the pieces as for
the whole text, so a piece's ids are kept and reused.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

KEPT_PIECES = 500_000
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CUT = re.compile(r" (?=\S)")
# Characters outside of white space, ASCII, and letters and signs of Latin, Greek, Cyrillic, Arabic, Chinese, Japanese and
# Korean. Libraries agree on the class and the lower case of those listed, and normalizers leave them as they are.
UNSURE = re.compile("[^\t-\r -~\xa0-\u012f\u0131-\u017e\u0391-\u03a1\u03a4-\u03a9\u03b1-\u03c9\u0400-\u0481\u0621-\u063a\u0641-\u064a"
                    "\u2010-\u2027\u3001-\u3003\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e]")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path`` (a few MB) as text that every task can read."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_characters() -> dict[str, int]:
    """The bytes that the characters of byte-level tokens stand for: visible ones for themselves, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _ranked_encoding(parsed: dict):
    """A ``tiktoken`` encoding with the same ids, or None if the tokenizer is no plain byte-level BPE in merge order."""
    model, before = parsed["model"], parsed.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and not parsed.get("normalizer") and before.get("type") == "ByteLevel"
             and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not any(model.get(x) for x in ("end_of_word_suffix", "continuing_subword_prefix", "dropout", "ignore_merges")))
    if not plain:
        return None
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [model["vocab"].get(x) for x in merged] != list(range(256, 256 + len(merged))):
        return None
    import tiktoken

    value = _byte_characters()
    added = {x["content"] for x in parsed.get("added_tokens", [])}
    ranks = {bytes(value[c] for c in token): k for token, k in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _word_end_encoding(parsed: dict):
    """A ``tiktoken`` encoding of words that each end with a zero byte, and the function that lists a text's words; or
    None if the tokenizer isn't BPE with word ends, in merge order, over lower-case matches of a pattern."""
    model, steps = parsed["model"], (parsed.get("pre_tokenizer") or {}).get("pretokenizers", [])
    kinds = [x.get("type") for x in (parsed.get("normalizer") or {}).get("normalizers", [])]
    end = model.get("end_of_word_suffix")
    fits = (model.get("type") == "BPE" and end and kinds == ["NFC", "Replace", "Lowercase"]
            and [x.get("type") for x in steps] == ["Split", "ByteLevel"] and steps[0].get("behavior") == "Removed"
            and steps[0].get("invert") and not steps[1].get("use_regex") and not steps[1].get("add_prefix_space")
            and parsed["normalizer"]["normalizers"][1] == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            and not any(model.get(x) for x in ("continuing_subword_prefix", "dropout", "ignore_merges")))
    if not fits:
        return None
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [model["vocab"].get(x) for x in merged] != list(range(512, 512 + len(merged))):
        return None
    import tiktoken

    value = _byte_characters()
    added = {x["content"] for x in parsed.get("added_tokens", [])}
    ranks = {bytes(value[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end): k
             for token, k in model["vocab"].items() if token not in added}
    if len(ranks) < len(model["vocab"]) - len(added):
        return None
    encoding = tiktoken.Encoding("word ends", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    return encoding, regex.compile(steps[0]["pattern"]["Regex"]).findall


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, as the library gives them for whole texts."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        self.specials = [x["content"] for x in parsed.get("added_tokens", [])]
        self.special = re.compile("|".join(f"(?:{re.escape(x)})" for x in self.specials)) if self.specials else None
        self.ranked = _ranked_encoding(parsed)
        self.word_ends = _word_end_encoding(parsed)
        self.by_piece = self._splits_at_spaces(parsed)
        self.lowers = any(x.get("type") == "Lowercase" for x in (parsed.get("normalizer") or {}).get("normalizers", []))
        self.kept: dict[str, bytes] = {}

    @staticmethod
    def _splits_at_spaces(parsed: dict) -> bool:
        before = parsed.get("pre_tokenizer") or {}
        steps = before.get("pretokenizers", [before])
        byte_level = steps[-1].get("type") == "ByteLevel" and not steps[-1].get("add_prefix_space")
        split = len(steps) == 2 and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
        return byte_level and (split or len(steps) == 1 and steps[0].get("use_regex", True))

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without special strings, encoded in one go with a special string between them."""
        if not self.specials:
            return self._whole(pieces)
        ids = np.frombuffer(self._whole([self.specials[0].join(pieces)])[0], "<u4")
        ends = np.r_[np.flatnonzero(ids == self.tokenizer.token_to_id(self.specials[0])), len(ids)].tolist()
        data = ids.tobytes()
        return [data[4 * a + 4:4 * b] for a, b in zip([-1, *ends], ends)]

    def _by_words(self, text: str) -> bytes:
        encoding, words = self.word_ends
        found = words(text.lower())
        return encoding.encode_to_numpy("\0".join([*found, ""]), disallowed_special=()).astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.word_ends:
            return self._encode(texts)
        sure = [not UNSURE.search(t) and not (self.special and self.special.search(t)) for t in texts]
        rest = iter(self._encode([t for t, plain in zip(texts, sure) if not plain]))
        return [self._by_words(t) if plain else next(rest) for t, plain in zip(texts, sure)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.ranked:
            return [self._whole([t])[0] if self.special and self.special.search(t) else
                    self.ranked.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes() for t in texts]
        if not self.by_piece:
            return self._whole(texts)
        # Lowering A-Z first makes more pieces equal.
        plain = [t.encode().lower().decode() for t in texts] if self.lowers else texts
        cut = [[] if self.special and self.special.search(t) else CUT.split(t) for t in plain]
        # Texts that hold a special string are encoded whole; of the others the first piece is, as it has no space.
        out = self._whole([parts[0] if parts else t for t, parts in zip(texts, cut)])
        known, rest = self.kept, [parts[1:] for parts in cut]
        new = [x for x in set().union(*rest) if x not in known]
        for start in range(0, len(new), 500):
            some = new[start:start + 500]
            known.update(zip(some, self._pieces([" " + x for x in some])))
        for i, parts in enumerate(rest):
            if parts:
                out[i] += b"".join(map(known.__getitem__, parts))
        if len(known) > KEPT_PIECES:
            for x in new:
                del known[x]
        return out


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per tokenizer and Python worker, so that later tasks reuse its pieces."""
    return Encoder(definition)
