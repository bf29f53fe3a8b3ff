import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from chiplab.llm import importance_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, most_words):
    words = WORD.findall((text or "").encode().lower().decode())
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, most_words, percent, buckets=10_000):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    own, wanted = [(i, *runs(t, most_words)) for i, t in docs], [runs(t, most_words)[1] for t in target]
    s, t = Counter(bucket(x) for _, _, r in own for x in r), Counter(bucket(x) for r in wanted for x in r)
    above, below = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * above / ((s[b] + 1) * below)))
    rows = []
    for doc_id, n_words, found in own:
        weight = sum(gain(bucket(x)) for x in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("most_words", [1, 3])
def test_draw_is_that_of_brute_force(spark, docs, most_words):
    target = ["abc de f", "The THE the 東京 ÜBER", None, "", "a" * 200 + " long long"]
    wanted = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    got = importance_sampling.resample(docs, wanted, percent=40, most_words=most_words)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(map(tuple, got.collect())) == brute_force(rows, target, most_words, 40)


def test_empty_tables(spark, docs, empty):
    assert importance_sampling.resample(empty, docs).count() == 0
    assert importance_sampling.resample(docs, empty).where("rank is not null").count() > 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(importance_sampling, "PART_CHARACTERS", 10)
    text = "ab cd  ef--gh " * 20 + "x" * 50 + " y" * 30
    assert importance_sampling.words(text) == WORD.findall(text)
