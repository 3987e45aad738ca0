"""Find credentials in whole texts and check those that carry a checksum.

One Aho-Corasick pass finds the keywords that start a credential; an anchored regular expression runs
only where a keyword was hit. Formats with a built-in checksum or structure are reported only if it
holds. Hexadecimal keys have no keyword; they are found by their run length.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"


def crc_suffix_holds(match: re.Match) -> bool:
    """GitHub and npm tokens end in the CRC-32 of their random part, as six base-62 digits."""
    body, digits = match[1][:-6], match[1][-6:]
    value = zlib.crc32(body.encode())
    expected = ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        expected = BASE62[digit] + expected
    return digits == expected


def jwt_header_holds(match: re.Match) -> bool:
    """A signed web token starts with a JSON object that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(match[1] + "=" * (-len(match[1]) % 4)))
    except (binascii.Error, ValueError):
        return False
    return isinstance(header, dict) and "alg" in header


class Kind(NamedTuple):
    """One kind of credential: lower-case keywords, the expression from there on, and a final check.

    If the expression fails after ``run``, it also fails from every later keyword inside that run.
    """
    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    check: Callable[[re.Match], bool]
    run: re.Pattern | None = None


# A key may stand in a string, as in JSON, where line breaks and slashes are written with backslashes.
# An encrypted key has header lines before its base64 text; none of them holds the mark of another key.
_BREAK = r"(?:\s|\\+[rn])"
PRIVATE_KEY = re.compile(
    rf"-----BEGIN ((?:[A-Z]+ )*PRIVATE KEY)-----{_BREAK}*+(?:[A-Za-z][A-Za-z0-9-]*+:(?:(?!-----)[^\r\n\\])*+{_BREAK}++)*+"
    r"(?:[A-Za-z0-9+/=\s]|\\+[rnt/])++-----END \1-----")

# In the order in which spans with one start are listed.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 8),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Kind("hex", (), re.compile(r"[0-9a-f]{32,}"), lambda m: True),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
         crc_suffix_holds),
    Kind("npm", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc_suffix_holds),
    Kind("jwt", ("eyj",), re.compile(r"(eyJ[\w-]+)\.[\w-]+\.[\w-]+", re.ASCII), jwt_header_holds, re.compile(r"eyJ[\w-]*+", re.ASCII)),
    Kind("private_key", ("-----begin ",), PRIVATE_KEY, lambda m: True),
)


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rank, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (rank, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """Spans (start, rank of the kind, kind, end) in code points, sorted; one kind's never overlap."""
    # One character per byte: offsets stay put, and lower-casing touches ASCII letters only.
    raw = text.encode("utf-8", "replace")
    plain, lower = raw.decode("latin-1"), raw.lower().decode("latin-1")
    found, free = [], [0] * len(KINDS)
    hits = sorted((last - size + 1, rank) for last, (rank, size) in _keywords().iter(lower))
    for start, rank in hits:
        kind = KINDS[rank]
        if start < free[rank]:
            continue
        if match := kind.pattern.match(plain, start):
            free[rank] = match.end()
            if kind.check(match):
                found.append((start, rank, kind.name, match.end()))
        elif kind.run and (run := kind.run.match(plain, start)):
            free[rank] = run.end()
    for rank, kind in enumerate(KINDS):
        if not kind.keywords:
            found += [(m.start(), rank, kind.name, m.end()) for m in kind.pattern.finditer(plain)]
    found.sort()
    if found and not text.isascii():
        at, points, place = 0, 0, {}
        for edge in sorted({e for s in found for e in (s[0], s[3])}):
            points += len(raw[at:edge].decode("utf-8", "replace"))
            at, place[edge] = edge, points
        found = [(place[a], rank, name, place[b]) for a, rank, name, b in found]
    return found


def scan(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the sorted spans of each whole ``text``, to ``docs``; replaces a column of that name.

    NULL and empty texts have none. Every row is scanned by itself, so repeated rows get equal spans.
    """
    rest = docs.drop("secrets")

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "rank": r, "kind": k, "end": b} for a, r, k, b in find_secrets(t or "")] for t in texts])

    return rest.withColumn("secrets", spans("text"))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap are replaced as one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.struct(
        F.when(s["start"] >= acc["at"], F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
        .otherwise(acc["done"]).alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))
    finish = lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
