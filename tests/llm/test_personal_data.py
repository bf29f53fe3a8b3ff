"""Personal data search against Python's regular expressions. All numbers and addresses here are made up for the test."""

import hashlib
import re
import time

import pytest

from chiplab.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes_luhn(digits):
    values = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
            "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def base_spans(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m.group())]
    return [f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(found)]


@pytest.fixture(scope="module")
def private():
    return [
        "write to a.b+c@mail.example.com, or x@y.z_q%w@host.example.org.", "a@b@c.de @x.y a@b. a@-.- 東京 é@ü.com é a@b.co",
        "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.000 1..2.3.4 300.1.2.3.4", "+1 (743) 555-3824, +44 20 7946 0958 - +1 2 +123456789012345678",
        "4111 1111 1111 1111 and 4111-1111-1111-1112; 4111  1111 1111 1111", "5 4111111111111111 4111111111111111 x 79927398713",
        "378282246310005 6011000990139424 12 345678901234567890123", "0" * 14 + " " + "0" * 20, "😀 4111111111111111 😀 1.1.1.1",
        "+" * 50 + "1234567890", "1-" * 40, "7" * 3000 + "." + "a" * 3000 + "@", " ".join(f"u{k}@h{k}.example" for k in range(2000))]


def test_base_kinds_are_those_of_plain_patterns(spark, docs, texts, private, empty):
    rows = [(k, t) for k, t in enumerate(texts + private)]
    got = {r.doc_id: r for r in personal_data.span_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        want = base_spans(text)
        row = got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text[:80]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(w.startswith(k + ":") for w in want) for k in PATTERNS]
        assert set(want) <= set(row.spans.split(",")) | {""}
    assert personal_data.span_digest(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "DE89370400440532013000",
             "call (555) 123-4567 now", "parts (555) 123-4567 now", "SSN 123-45-6789", "lot 123-45-6789", "tel +1 (743) 555-3824"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.spans] for r in found.collect()}
    assert spans == {0: ["GB82 WEST 1234 5698 7654 32"], 1: [], 2: ["DE89370400440532013000"], 3: ["(555) 123-4567"], 4: [],
                     5: ["123-45-6789"], 6: [], 7: ["+1 (743) 555-3824"]}
    scores = {r.doc_id: [s.score for s in r.spans] for r in found.collect()}
    assert scores[0] > scores[2]


def test_long_runs_take_linear_time(spark):
    long = spark.createDataFrame([(1, "a" * 2_000_000), (2, "1" * 2_000_000), (3, "1 " * 1_000_000), (4, "1.1 " * 200_000),
                                  (5, "+1" + " " * 2_000_000), (6, "A" * 2_000_000)], "doc_id long, text string")
    start = time.time()
    assert {r.doc_id: r.n_email + r.n_card + r.n_phone for r in personal_data.span_digest(long).collect()} == dict.fromkeys(range(1, 7), 0)
    assert time.time() - start < 60
