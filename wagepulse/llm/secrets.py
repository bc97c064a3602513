"""Secrets in texts: keywords locate candidates, anchored patterns read them, checksums confirm issued tokens."""

from __future__ import annotations

import re
import zlib
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of secret, in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "github", "npm"]

# What sets off each pattern, in lower case.
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}

# Pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "github": (re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 1, 36),
    "npm": (re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 1, 36),
}
CHECKED = {"github", "npm"}
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum(body: str) -> str:
    """The six digits that close an issued token: CRC-32 of its body in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@cache
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            automaton.add_word(keyword, (kind, len(keyword)))
    automaton.make_automaton()
    return automaton


def spans_of(text: str | None) -> list[dict]:
    """Every secret of one text, by start and then kind."""
    if not text:
        return []
    found = [("hex", *match.span()) for match in HEX_RUN.finditer(text)]
    # This letter alone grows when it is lowered, which would shift positions.
    lowered = text.replace("İ", " ").lower()
    hits = sorted((end - size + 1, kind) for end, (kind, size) in _automaton().iter(lowered))
    free = dict.fromkeys(KEYWORDS, 0)
    for start, kind in hits:
        pattern, group, least = PATTERNS[kind]
        if start < free[kind] or not (match := pattern.match(text, start)):
            continue
        free[kind] = match.end()
        value = match[group]
        if len(value) >= least and (kind not in CHECKED or checksum(value[:-6]) == value[-6:]):
            found.append((kind, *match.span()))
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of kind, start and end, in code points, end exclusive.

    Kinds: ``assign`` (a named password, secret, token or key with its value),
    ``access`` (cloud access key IDs), ``hex`` (24 or more lower-case hex
    digits), and ``github`` and ``npm`` (issued tokens with a right checksum).
    Spans of different kinds may overlap. Null and empty texts give an empty array.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([spans_of(value.as_py()) for value in texts], pa.list_(SPAN))

    return scan(text)


def _masked():
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        masked = []
        for value in texts:
            text, parts, at = value.as_py(), [], 0
            for span in spans_of(text):
                if span["end"] > at:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], "[secret]"]
                    at = span["end"]
            masked.append("".join(parts) + text[at:] if parts else text)
        return pa.array(masked, pa.string())

    return mask


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by ``[secret]``; overlapping secrets become one mark.

    All rows and other columns stay; ``n_chars``, where present, is counted anew. Null texts stay null.
    """
    masked = docs.withColumn("text", _masked()(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked
