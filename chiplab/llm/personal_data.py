"""Personal data in text: patterns propose spans, checksums confirm them, and words nearby adjust their score.

Everything is a built-in column expression, so texts never leave the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEARBY = 40  # characters on either side of a span that are searched for context words
GATHERED = 512  # spans gathered in one array before a new one begins, as each addition copies the array
CONTEXT_BONUS = 0.3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check: from the right, every second one counts double."""
    start = F.struct(F.lit(0).alias("total"), F.lit(False).alias("twice"))

    def add(state: Column, digit: Column) -> Column:
        d = digit.cast("int")
        doubled = 2 * d - F.when(d > 4, 9).otherwise(0)
        return F.struct((state["total"] + F.when(state["twice"], doubled).otherwise(d)).alias("total"),
                        (~state["twice"]).alias("twice"))

    return F.aggregate(F.split(F.reverse(_digits(value)), ""), start, add, lambda state: state["total"] % 10 == 0)


def mod97(value: Column) -> Column:
    """Whether an account number, its first four characters put last and letters read as 10 to 35, is 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def add(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def at_most_255(value: Column) -> Column:
    """Whether no part between the dots of ``value`` exceeds 255."""
    def small(part: Column) -> Column:
        digits = F.ltrim(part, F.lit("0"))
        return (F.length(digits) < 3) | ((F.length(digits) == 3) & (digits <= "255"))

    return F.forall(F.split(value, r"\."), small)


def _digits_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it looks, what confirms it, how sure that makes us, and which words say more."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    needs: str = ""  # a character without which a text isn't searched


# The patterns never start again inside a run of characters that has already failed, so long runs cost linear time.
# They test the character at hand before they look back, which spares most places the slower test.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda value: F.lit(True), 0.7, "e-?mail|contact|write|reply", needs="@"),
    Kind("ip", r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         at_most_255, 0.5, r"\bip\b|address|host|server"),
    # 14 to 19 digits, with single blanks or hyphens between them, that no further digit continues on either side.
    Kind("card", r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         luhn, 0.7, "card|visa|master|credit|debit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digits_between(10, 15), 0.6, "phone|tel|call|mobile|fax", needs="+"),
    Kind("iban", r"(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9]).{4}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod97, 0.7, "iban|account|bank|transfer"),
    Kind("local_phone",
         r"(?=[(0-9])(?<![0-9+(.-])(?<!\+[0-9]{1,3}[ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
         lambda value: F.lit(True), 0.3, "phone|tel|call|mobile|fax"),
    Kind("social_security", r"(?=[0-9]{3}-)(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda value: F.lit(True), 0.3, "ssn|social security"),
]


def _spans(kind: Kind, order: int, found: Column, between: Column) -> Column:
    """Places of the found values, from the texts between them, with their scores; failing values are dropped."""
    none = F.array().cast("array<struct<start: long, kind_order: int, stop: long, kind: string, score: double>>")

    def add(state: Column, i: Column) -> Column:
        value, before, after = F.get(found, i), F.get(between, i), F.get(between, i + 1)
        begin = state["at"] + F.length(before)
        stop = begin + F.length(value)
        nearby = F.concat(F.right(before, F.lit(NEARBY)), F.lit("\n"), F.left(after, F.lit(NEARBY)))
        score = F.lit(kind.score) + F.when(nearby.rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), stop.alias("stop"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        return F.struct(stop.alias("at"), F.when(kind.confirmed(value), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def gather(state: Column, first: Column) -> Column:
        places = F.sequence(first, F.least(first + GATHERED, F.size(found)) - 1)
        part = F.aggregate(places, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.struct(part["at"].alias("at"), F.array_append(state["parts"], part["spans"]).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array(none).alias("parts"))
    parts = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1, F.lit(GATHERED)), start, gather, lambda state: state["parts"])
    return F.when(F.size(found) > 0, F.flatten(parts)).otherwise(none)


def find_personal_data(docs: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row; ``spans``: array of (kind, start, stop, score), by start and then kind.

    Places count code points from 0, ``stop`` is exclusive. Values of one kind don't overlap; the leftmost wins, and a
    value that its checksum or digit count refutes is dropped without another try inside it. Email, ip, card and phone
    always reach a score of 0.5; phone numbers without a country code and social security numbers only do beside a word
    that names them. Null and empty texts have no spans; repeated rows are searched each; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    search = lambda k: F.when(F.contains(text, F.lit(k.needs)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
    found = rows.select("doc_id", "text", *[F.coalesce(search(k), F.array()).alias(k.name) for k in KINDS])
    cut = found.select("doc_id", *[k.name for k in KINDS], *[
        F.when(F.size(k.name) > 0, F.split("text", k.pattern, -1)).alias(f"not_{k.name}") for k in KINDS])
    spans = F.concat(*[_spans(k, i, F.col(k.name), F.col(f"not_{k.name}")) for i, k in enumerate(KINDS)])
    likely = F.filter(F.sort_array(spans), lambda s: s["score"] >= least_score)
    return cut.select("doc_id", F.transform(likely, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["score"].alias("score"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def span_digest(docs: DataFrame, base: tuple[str, ...] = ("email", "ip", "card", "phone")) -> DataFrame:
    """(doc_id, n_<kind> of each base kind, base_sha256, spans as text): counts, and a checksum of the base kinds' spans."""
    found = find_personal_data(docs)
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
