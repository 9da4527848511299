"""Secrets in texts: keys and passwords by their form, and strings too random to be words."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log2
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import read_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
#: Kinds of findings, in the order of those that start at the same place.
KINDS = ["assign", "access", "hex", "entropy"]


@dataclass(frozen=True)
class CharacterClass:
    """Strings of some characters, and how random a window of them must be to count as a secret.

    ``bits`` is Shannon entropy per character; 99 of 100 random strings lie
    above it. A window must also hold each of the ``kinds`` of characters:
    digits (0), lower-case (a) and upper-case letters (A).
    """

    chars: str
    kinds: str
    window: int
    bits: float


CLASSES = (
    CharacterClass("0-9a-f", "0a", 16, 2.6),
    CharacterClass("0-9A-F", "0A", 16, 2.6),
    CharacterClass("A-Z0-9", "0A", 16, 3.1),
    CharacterClass("A-Za-z0-9+/_-", "0aA", 20, 3.6),
)
KIND = dict.fromkeys(digits, "0") | dict.fromkeys(ascii_lowercase, "a") | dict.fromkeys(ascii_uppercase, "A")

#: Random-looking strings that are no secrets: addresses, unique ids, checksums and placeholders.
ALLOWED = (
    r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*://[^\s\"'<>]+",
    r"(?<![^\s@])[^\s@]+@[^\s@]+",
    r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Fa-f])",
    r"(?:md5|sha-?(?:1|224|256|384|512)|checksum|commit|digest)[\"']?[\s:=-]+[\"']?[A-Za-z0-9+/=]+",
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]*(?:EXAMPLE|example|0123456789|123456789|abcdef|ABCDEF|xxxx|XXXX)[A-Za-z0-9+/_-]*",
)


def random_windows(text: str, kinds: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows that hold all ``kinds`` and at least ``bits`` of entropy.

    The window moves on one character at a time. Only the counts of the
    character that leaves and of the one that enters change, and with them
    the sum of count * log2(count) from which the entropy follows.
    """
    weigh = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts, held = dict.fromkeys(text, 0), dict.fromkeys("0aA", 0) | {"": 0}
    total, start, end = 0.0, 0, -1
    for at, char in enumerate(text):
        if at >= window:
            old = text[at - window]
            counts[old] -= 1
            total -= weigh[counts[old] + 1] - weigh[counts[old]]
            held[KIND.get(old, "")] -= 1
        counts[char] += 1
        total += weigh[counts[char]] - weigh[counts[char] - 1]
        held[KIND.get(char, "")] += 1
        if at >= window - 1 and log2(window) - total / window >= bits and all(held[k] for k in kinds):
            if at + 1 - window > end:
                if end >= 0:
                    yield start, end
                start = at + 1 - window
            end = at + 1
    if end >= 0:
        yield start, end


class SecretFinder:
    """The patterns of one set of classes and allowed strings, ready to search texts."""

    def __init__(self, classes: tuple[CharacterClass, ...], allowed: tuple[str, ...]):
        self.classes = [(re.compile(f"[{c.chars}]{{{c.window},}}"), c) for c in classes]
        self.allowed = [re.compile(pattern, re.ASCII) for pattern in allowed]
        shortest = min((c.window for c in classes), default=1)
        chars = "".join(c.chars.removesuffix("-") for c in classes)
        #: Any string that may hold a window of any class.
        self.candidate = re.compile(f"[{chars}-]{{{shortest},}}" if classes else r"(?!)")

    def random_strings(self, text: str) -> list[tuple[int, int]]:
        found: list[tuple[int, int]] = []
        for string in self.candidate.finditer(text):
            value, offset = string.group(), string.start()
            if value.isalpha():
                continue
            for pattern, kind in self.classes:
                for part in pattern.finditer(value):
                    first = offset + part.start()
                    found += [(first + s, first + e) for s, e in random_windows(part.group(), kind.kinds, kind.window, kind.bits)]
        if not found:
            return found
        harmless = sorted(m.span() for pattern in self.allowed for m in pattern.finditer(text))
        starts, reach = [start for start, _ in harmless], [-1, *accumulate((end for _, end in harmless), max)]
        joined: list[tuple[int, int]] = []
        for start, end in sorted(found):
            if reach[bisect_right(starts, start)] >= end:
                continue
            if joined and start <= joined[-1][1]:
                joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
            else:
                joined.append((start, end))
        return joined

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind, end) of all findings in order."""
        found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
        found += [(start, 3, end) for start, end in self.random_strings(text)]
        return sorted(found)


def find_secrets(
    text: Column, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED
) -> Column:
    """Secrets in a text: an array of (kind, start, end) in code points, by start and kind.

    ``assign`` is a value given to a name such as ``password``, ``access`` an
    access key id, ``hex`` a long hexadecimal string. ``entropy`` is any
    stretch of the character classes that is as random as a key, also inside
    the other kinds, unless it lies in a string that ``allowed`` matches.
    A null or empty text has none.
    """

    def found(texts: pa.Array) -> pa.Array:
        finder = SecretFinder(classes, allowed)
        spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in finder.find(t.as_py() or "")] for t in texts]
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(spans, pa.list_(span))

    return F.arrow_udf(found, "array<struct<kind: string, start: bigint, end: bigint>>")(text)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, where they lie, and a digest of those found by form."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", find_secrets(docs.text).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = listed(F.filter("found", lambda s: s["kind"] != "entropy"))
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(by_form.cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count("entropy"),
    )
