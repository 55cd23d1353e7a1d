"""Find personal data in texts with Spark's built-in functions.

Regular expressions propose spans, number checks (Luhn for cards, modulo 97 for bank accounts) confirm
them, and words close to a span adjust its score. Expressions are written so that a long run of
letters or digits is read once, not again from each of its characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20  # characters in which words adjust a span's score
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    length = F.length(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, place, F.lit(1)).cast("int") * F.when((length - place) % 2 == 1, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), length), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 modulo 97."""
    plain = F.upper(F.regexp_replace(account, "[^A-Za-z0-9]", ""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _address_parts(value: Column) -> Column:
    """Whether all numbers of a dotted address are at most 255."""
    short = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return F.forall(short, lambda p: (F.length(p) <= 3) & (F.left(p, F.lit(3)).cast("int") <= 255))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. `score` is that of a confirmed span without a context word."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
        0.7,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _address_parts, 0.6, r"\bip\b|address|server|host"),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        lambda v: F.length(digits(v)).between(16, 19) & passes_luhn(digits(v)),
        0.7,
        "card|visa|credit|payment|karte|carte|tarjeta",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(8, 15), 0.6, "phone|call|tel|fax|mobile"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", passes_mod_97, 0.7, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security|tax id"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _proposed(kind: Kind, found: Column, between: Column) -> Column:
    """Spans of a kind's matches: `found` are the matches, `between` the text before, between and after them."""

    def add(state: Column, k: Column) -> Column:
        before, value = F.get(between, k), F.get(found, k)
        start = state["at"] + F.length(before)
        context = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_BEFORE)), F.left(F.get(between, k + 1), F.lit(CONTEXT_AFTER)))
        score = F.lit(kind.score) + F.when(F.lower(context).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), score.alias("score"), value.alias("value"))
        return F.struct((start + F.length(value)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double,value:string>>)")
    state = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), none.alias("spans")), add)
    return F.when(F.size(found) > 0, F.filter(state["spans"], lambda s: kind.confirm(s["value"]) & (s["score"] >= LEAST_SCORE))).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """docs with `spans`: kind, start, end (characters, end exclusive), score and value of each.

    Spans of a kind don't overlap and stand in order of their start, kinds in the order given. Null and
    empty texts have none. A column of docs named spans is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [c for c in docs.columns if c.lower() != "spans"]
    found = docs.select(F.struct(*[f"`{c}`" for c in kept]).alias("_row"), whole.alias("_text"))
    found = found.select("*", *[F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)).alias(f"_{k.name}") for k in kinds])
    cuts = [F.when(F.size(f"_{k.name}") > 0, F.split("_text", k.pattern, -1)).alias(f"_{k.name}_cut") for k in kinds]
    found = found.select("_row", *[f"_{k.name}" for k in kinds], *cuts)
    spans = F.concat(*[_proposed(k, F.col(f"_{k.name}"), F.col(f"_{k.name}_cut")) for k in kinds])
    return found.select("_row.*", spans.alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the folder: counts and places."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
