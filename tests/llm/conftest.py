"""Small documents with odd ones among them, which every text operator is tested on."""

import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int, node string, x int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 400))) for _ in range(60)]
    near = [re.sub(r"^\S+", w, prose[0]) for w in ("one", "two", "three")]
    odd = [None, "", " ", "\n \n\t x", "a  b   c ", "It's 'S you'll!!  ok\r\n", "<|endoftext|> a  <|endoftext|>b", "é́ ÜBER 東京 ١٢",
           "a" * 5000, "same same same", "Same same SAME", "word", "long " * 6000]
    return prose + near + [prose[1]] * 20 + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With repeated rows, a null id and columns named like the operators' own."""
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, 0, 1, "n", 2) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id here", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
