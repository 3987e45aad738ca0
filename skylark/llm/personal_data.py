"""Find personal data in whole texts with Spark's own functions.

A regular expression per kind proposes spans, a validator (Luhn, mod 97, value ranges) confirms them, and
words of the surroundings raise their score. Every expression reads a text once, left to right: runs of
characters are taken whole and never tried again from within, so no text takes more than linear time.

One pass puts a mark before and after each match; cutting the text at the marks then gives the matches, what
lies between them, and with running lengths their places.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
# Spans below this score are left out.
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MARK, OTHER = "\x01", "\x02"
# Lengths are summed up in blocks of so many, since adding to an array copies it.
BLOCK = 1000

# Characters of an IBAN by country (ISO 13616).
IBAN_LENGTHS = {"AT": 20, "BE": 16, "CH": 21, "CZ": 24, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HU": 28, "IE": 22,
                "IT": 27, "LU": 20, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "SE": 24}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda text: F.length(digits(text)).between(least, most)


def luhn_holds(text: Column) -> Column:
    """16 to 19 digits whose last one is the Luhn check digit."""
    return let(digits(text), lambda d: F.when(F.length(d).between(16, 19), F.call_function("luhn_check", d)).otherwise(False))


def mod_97_holds(text: Column) -> Column:
    """An IBAN, read as a number with its first four characters moved to the end, leaves 1 when divided by 97."""
    bare = F.replace(text, F.lit(" "), F.lit(""))
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: ((rest * F.when(c < "A", 10).otherwise(100) + value(c)) % 97).cast("int")
    return let(bare, lambda b: F.aggregate(F.split(F.concat(F.substring(b, 5, 40), F.substring(b, 1, 4)), ""), F.lit(0), step) == 1)


class Kind(NamedTuple):
    """One kind of personal data: its expression, what confirms a match, its score, and words that raise it.

    Texts without ``hint``, a simpler expression that every match holds, are passed over quickly.
    """
    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str


_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
_LOCAL = "[A-Za-z0-9._%+-]"
_IBAN = "|".join(f"{country}[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{n - 4}}}" for country, n in IBAN_LENGTHS.items())

# In the order in which spans are listed. An address may begin right after the one before it.
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7,
         "mail|contact|kontakt|write to|schreib|correo|courriel"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.5,
         r"\bip\b|address|adress|host|server|login|dirección"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++", luhn_holds, 0.6, "card|visa|karte|carte|tarjeta|credit|kredit|crédit|crédito"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(8, 15), 0.6, r"phone|call|\btel|fax|mobil|handy|appel|llam|telefon|téléphone|teléfono"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", mod_97_holds, 0.7, "iban|account|bank|konto|compte|cuenta"),
    # Many other numbers look like this one, so only the words around it make it one.
    Kind("social_security", "[0-9]-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
         r"\bssn\b|social security"),
)


def running_totals(values: Column) -> Column:
    """For each number of a non-empty array the sum of those before it."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("before"))
    add = lambda acc, v: F.struct((acc["total"] + v).alias("total"), F.array_append(acc["before"], acc["total"]).alias("before"))
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)), lambda at: F.aggregate(F.slice(values, at, BLOCK), start, add))
    return let(blocks, lambda bs: F.flatten(F.zip_with(
        bs, F.aggregate(F.transform(bs, lambda b: b["total"]), start, add)["before"], lambda b, carry: F.transform(b["before"], lambda v: v + carry))))


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind as an array of spans."""
    pieces = F.split(F.regexp_replace(text, F.lit(kind.pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1)

    def span(before: Column, i: Column, p: Column) -> Column:
        start = before + F.length(p[2 * i])
        near = F.lower(F.concat(F.substring(p[2 * i], -CONTEXT_CHARS, CONTEXT_CHARS), F.lit(" "), F.substring(p[2 * i + 2], 1, CONTEXT_CHARS)))
        score = F.round(F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0), 2)
        return F.when(kind.check(p[2 * i + 1]), F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                                                         (start + F.length(p[2 * i + 1])).alias("end"), score.alias("score")))

    def listed(p: Column) -> Column:
        lengths = F.transform(F.sequence(F.lit(0), F.size(p) - 2, F.lit(2)), lambda i: (F.length(p[i]) + F.length(p[i + 1])).cast("bigint"))
        found = let(lengths, lambda ls: F.transform(running_totals(ls), lambda before, i: span(before, i, p)))
        return F.filter(found, lambda s: s["score"] >= LEAST_SCORE)

    none = F.array().cast(SPANS)
    return F.when(text.rlike(kind.hint), let(pieces, lambda p: F.when(F.size(p) > 1, listed(p)).otherwise(none))).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``, the spans of each whole ``text``, to ``docs``; replaces a column of that name.

    A span has ``kind``, ``start``, ``end`` (code points, the end exclusive) and ``score``; spans are ordered
    by kind, then start, and those of one kind never overlap. NULL and empty texts have none. Every row is
    searched by itself, so repeated rows get equal spans; an empty table stays empty.
    """
    # The mark itself may occur in a text; a character that no pattern knows either takes its place.
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(OTHER))
    return docs.withColumn("personal_data", let(text, lambda t: F.concat(*[spans_of(t, kind) for kind in KINDS])))
