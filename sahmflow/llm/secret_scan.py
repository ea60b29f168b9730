"""Find secrets: known key formats, and values that would be hard to guess.

Three formats are found by pattern. Beyond these, values that follow a word
such as "password" or "token" are rated by how many guesses an attacker would
need. A value is cut into common words, dates, repeats, keyboard walks and
single characters tried by brute force; the cheapest such cut is found by
dynamic programming and its cost is the logarithm of the guesses. Values that
cost enough are reported too. Plain words after such a word are cheap only if they
are known, so give ``ranked_words`` of a large vocabulary to scan prose.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from functools import partial
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose texts a task holds a second time, as Python strings, while it cleans them.
CLEANED_ROWS = 500
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?)["']?\s{0,3}(?::=|=>|[:=]|\bis\b)\s{0,3}["']?([^\s"'<>,;]{8,})""",
    re.IGNORECASE | re.ASCII,
)
_HINTS = ("pass", "pwd", "secret", "token", "api", "credential")

#: Words that guesses start with, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "secret", "master", "dragon", "monkey", "football",
    "baseball", "sunshine", "princess", "shadow", "superman", "batman", "trustno", "hello", "freedom", "whatever",
    "test", "guest", "root", "user", "changeme", "default", "example", "sample", "demo", "token",
    "server", "system", "access", "summer", "winter", "spring", "autumn", "monday", "friday", "january",
    "computer", "internet", "michael", "jennifer", "charlie", "jordan", "hunter", "killer", "soccer", "love",
)
#: Keyboard rows and sequences that a finger or mind runs along, each in both directions.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "1qaz2wsx3edc4rfv", "abcdefghijklmnopqrstuvwxyz")

COMMON_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
#: Shorter words cost no less than their letters; longer ones are rare.
_WORD_SIZES = range(4, 17)
_DATE = re.compile(r"(?=((?:19|20)\d\d(?:[-/.]?(?:0\d|1[0-2])[-/.]?[0-3]\d)?|[0-3]\d[-/.]?(?:0\d|1[0-2])[-/.]?(?:19|20)\d\d))")
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.DOTALL)
_LEET = str.maketrans("013457@$!", "oieastasi")


def ranked_words(vocabulary_file: str) -> dict[str, int]:
    """Ranks of the common passwords and then of a vocabulary's words, most frequent first.

    The file is that of a byte-level vocabulary of the tokenizers library, whose
    entries stand in the order of their frequency; those that start a word begin
    with the sign for a space."""
    with open(vocabulary_file, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    words = (entry[1:].lower() for entry in sorted(entries, key=entries.get) if re.fullmatch(r"\u0120[A-Za-z]{4,16}", entry))
    return {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 1)}


def _patterns(value: str, ranks: Mapping[str, int]) -> Iterator[tuple[int, int, float]]:
    """(start, end, log10 of guesses) of every word, date, repeat and walk in a value."""
    plain = value.lower()
    plain = plain if len(plain) == len(value) else value
    for text, extra in ((plain, 0.0), (plain.translate(_LEET), 1.0)):
        for size in _WORD_SIZES:
            for start in range(len(text) - size + 1):
                rank = ranks.get(text[start : start + size])
                if rank:
                    changed = value[start : start + size] != text[start : start + size]
                    yield start, start + size, log10(rank) + max(extra, 0.3 * changed)
    for found in _DATE.finditer(value):
        yield found.start(1), found.end(1), 2.0 if len(found[1]) == 4 else 4.6
    for found in _REPEAT.finditer(value):
        yield found.start(), found.end(), len(found[1]) + log10(len(found[0]) / len(found[1]))
    for walk in (*WALKS, *(walk[::-1] for walk in WALKS)):
        start = 0
        while start < len(plain) - 2:
            at, end = walk.find(plain[start : start + 3]), start + 3
            if at < 0:
                start += 1
                continue
            while end < len(plain) and at + end - start < len(walk) and plain[end] == walk[at + end - start]:
                end += 1
            yield start, end, 1.7 + log10(end - start)
            start = end - 1


def guess_cost(value: str, ranks: Mapping[str, int] = COMMON_RANKS) -> float:
    """Logarithm to base 10 of the guesses needed for a value, by its cheapest segmentation."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _patterns(value, ranks):
        ending.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end in range(1, len(value) + 1):
        # One more character by brute force costs ten guesses for each guess so far.
        best.append(min([best[-1] + 1.0, *(best[start] + cost + 0.3 for start, cost in ending.get(end, ()))]))
    return best[-1]


def find_secrets(
    text: str, least_cost: float = 10.0, ranks: Mapping[str, int] = COMMON_RANKS
) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; positions are code points."""
    found = [("access", *match.span()) for match in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *match.span()) for match in _HEX.finditer(text)]
    lowered = text.lower()
    if any(hint in lowered for hint in _HINTS):
        found += [("assign", *match.span()) for match in _ASSIGN.finditer(text) if len(match[2]) >= 12]
        taken = list(found)
        for match in _CONTEXT.finditer(text):
            start, end = match.span(1)
            covered = any(start < other_end and other_start < end for _, other_start, other_end in taken)
            if not covered and guess_cost(match[1], ranks) >= least_cost:
                found.append(("guess", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``[secret]``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scan(
    batches: Iterator[pa.RecordBatch], least_cost: float, redacted: bool, ranks: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], []]
        for value in batch.column(1):
            text = value.as_py()
            spans = find_secrets(text or "", least_cost, ranks)
            columns[0].append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
            columns[1].append(redact(text, spans) if redacted and text is not None else None)
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(columns[0], pa.list_(span)), pa.array(columns[1], pa.string())],
            names=["id", "spans", "redacted"],
        )


def scan_secrets(
    documents: DataFrame,
    least_cost: float = 10.0,
    redacted: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks: Mapping[str, int] = COMMON_RANKS,
) -> DataFrame:
    """One row per document: ``id_col``, spans (kind, start, end) and the redacted text.

    ``least_cost`` is the logarithm of the guesses from which a value counts as
    a secret, and ``ranks`` are those of the words that guesses try. ``redacted`` is null for a null text or where it isn't asked for.
    Null and empty texts have no spans. Repeated rows come back repeated, and
    an empty table gives no rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(
        partial(_scan, least_cost=least_cost, redacted=redacted, ranks=ranks),
        "id long, spans array<struct<kind: string, start: long, end: long>>, redacted string",
    )
    return found.withColumnRenamed("id", id_col)


def redact_secrets(
    documents: DataFrame, least_cost: float = 10.0, text_col: str = "text", ranks: Mapping[str, int] = COMMON_RANKS
) -> DataFrame:
    """The documents with every secret in their texts replaced, and all other columns as they are."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(first, CLEANED_ROWS) for batch in batches for first in range(0, batch.num_rows, CLEANED_ROWS))
        for batch in slices:
            texts = (value.as_py() for value in batch.column(text_col))
            cleaned = [text and redact(text, find_secrets(text, least_cost, ranks)) for text in texts]
            place = batch.schema.get_field_index(text_col)
            yield batch.set_column(place, batch.schema.field(place), pa.array(cleaned, batch.schema.field(place).type))

    return documents.mapInArrow(clean, documents.schema)
