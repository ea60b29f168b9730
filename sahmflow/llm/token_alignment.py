"""Compare how two tokenizers cut the same texts.

Equal texts are brought together first, so that each distinct text is encoded
and aligned once. Where a token of both tokenizers ends at the same byte, the
text is cut into groups, and the two tokens are linked. Links are counted over
the whole corpus, each text as often as it occurs, and every document gets the
measures of its text.

Two tokens can end together only if the bytes of one end with those of the
other. So there are at most about as many distinct links as both vocabularies
have bytes, half a million for 80,000 tokens, and their counts fit every task.

Both vocabularies start a new token at a single space between two other
characters. Texts are cut there, and a task encodes and aligns each part that
it meets again only once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sahmflow.sources.tables import new_work_folder

#: New parts are encoded in batches of about this many characters.
BATCH_CHARS = 1_000_000
#: Texts whose links are handed on at once.
BATCH_TEXTS = 500
#: Parts whose alignment a task remembers.
REMEMBERED = 300_000
#: Links that a task counts before it hands on their sums.
COUNTED_LINKS = 1 << 21
#: sentencepiece writes a space as this character.
_SPACE = "▁"
_SAFE = re.compile(rf"(?<=[^\s{_SPACE}]) (?=[^\s{_SPACE}])")

#: How a byte-level vocabulary splits words if it says so in this way.
_SPLITS_WORDS = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Texts, which get a space in front, to their token ids; and the bytes of every token.
Tokenizer = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def _byte_level(model: bytes) -> Tokenizer:
    """A byte-level vocabulary of the tokenizers library.

    If the vocabulary is numbered in the order of its merges, tiktoken gives the same
    ids in a quarter of the time."""
    import tiktoken
    from tokenizers import Tokenizer as Library

    # Printable bytes stand for themselves, all others for the characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (byte for byte in range(256) if byte not in printable)
    value = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    settings = json.loads(model)
    added = {token["content"]: token["id"] for token in settings["added_tokens"]}
    vocabulary = settings["model"]["vocab"] | added
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        spelled[number] = token.encode() if token in added else bytes(map(value.__getitem__, token))

    merged = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "") for merge in settings["model"]["merges"]]
    in_order = [vocabulary[token] for token in merged] == list(range(256, 256 + len(merged)))
    if in_order and settings["normalizer"] is None and settings["pre_tokenizer"] == _SPLITS_WORDS:
        ranks = {spelled[number]: number for token, number in vocabulary.items() if token not in added}
        ranked = tiktoken.Encoding("byte_level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [ranked.encode_ordinary(" " + text) for text in texts], spelled

    library = Library.from_str(model.decode())
    library.encode_special_tokens = True
    library.no_truncation()
    library.no_padding()
    return lambda texts: [
        found.ids for found in library.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
    ], spelled


def _pieces(model: bytes) -> Tokenizer:
    """A sentencepiece vocabulary, which adds the space by itself."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [
        bytes([int(piece[3:5], 16)]) if library.is_byte(number) else piece.replace(_SPACE, " ").encode()
        for number, piece in enumerate(map(library.id_to_piece, range(library.vocab_size())))
    ]
    return lambda texts: library.encode(texts, num_threads=1), spelled


def _tokenizer(model: bytes, name: str) -> Tokenizer:
    return _pieces(model) if name.endswith(".model") else _byte_level(model)


class Aligner:
    """Aligns texts by their parts, and remembers the parts."""

    def __init__(self, models: tuple[tuple[bytes, str], tuple[bytes, str]]):
        tokenizers = [_tokenizer(*model) for model in models]
        self.encoders, self.spelled = zip(*tokenizers, strict=True)
        self.lengths = [np.array([len(token) for token in spelled]) for spelled in self.spelled]
        #: Every token's id in decimal, as it stands within a group and at the end of its half.
        self.written = [
            f"{number}{sign}" for spelled, end in zip(self.spelled, "|;", strict=True) for number in range(len(spelled)) for sign in ("," + end)
        ]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.unlike: set[int] = set()
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.sizes: tuple[list[int], list[int]] = ([], [])

    def _learn(self, parts: list[str]) -> None:
        """Encode and align new parts, all of them in one row of bytes."""
        plain = [b" " + part.encode() for part in parts]
        first, second = (np.fromiter(chain.from_iterable(encode(parts)), np.int64) for encode in self.encoders)
        if any(
            b"".join(map(spelled.__getitem__, ids.tolist())) != b"".join(plain)
            for spelled, ids in zip(self.spelled, (first, second), strict=True)
        ):
            if len(parts) > 1:
                self._learn(parts[: len(parts) // 2])
                self._learn(parts[len(parts) // 2 :])
                return
            self.unlike.add(len(self.known))
            first, second, plain = first[:0], second[:0], [b""]
        ends, other_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (first, second), strict=True))
        place = np.searchsorted(other_ends, ends)
        closes = other_ends[place] == ends if len(ends) else np.zeros(0, bool)
        other_closes = np.zeros(len(second), bool)
        other_closes[place[closes]] = True

        # Tokens in the order in which the groups are written, each with the sign after it.
        group, other_group = (np.cumsum(closed) - closed for closed in (closes, other_closes))
        order = np.argsort(np.concatenate([2 * group, 2 * other_group + 1]), kind="stable")
        codes = np.concatenate([2 * first + closes, 2 * (len(self.spelled[0]) + second) + other_closes])[order]
        written = list(map(self.written.__getitem__, codes.tolist()))
        links = (first[closes] << 32 | second[place[closes]]).tobytes()
        bounds = np.cumsum([0, *map(len, plain)])
        before, other_before = (np.searchsorted(side, bounds, side="right") for side in (ends, other_ends))
        linked = (8 * np.concatenate([[0], np.cumsum(closes)])[before]).tolist()
        tokens = (before + other_before).tolist()

        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        self.groups += ["".join(written[start:end]) for start, end in pairwise(tokens)]
        self.links += [links[start:end] for start, end in pairwise(linked)]
        for sizes, side in zip(self.sizes, (before, other_before), strict=True):
            sizes += np.diff(side).tolist()

    def align(self, text: str) -> tuple[int, int, np.ndarray, str]:
        """Numbers of tokens of both kinds, links, and groups as ``a1,a2|b1;a3|b2``.

        A link holds the first token's id in its upper half and the second's in the lower.
        """
        parts = _SAFE.split(text)
        if len(self.known) > REMEMBERED:
            self._forget()
        fresh, chars = [], 0
        for part in set(parts).difference(self.known):
            fresh.append(part)
            chars += len(part)
            if chars >= BATCH_CHARS:
                self._learn(fresh)
                fresh, chars = [], 0
        if fresh:
            self._learn(fresh)
        numbers = list(map(self.known.__getitem__, parts))
        if self.unlike and not self.unlike.isdisjoint(numbers):
            return 0, 0, np.empty(0, np.int64), ""
        first, second = (sum(map(sizes.__getitem__, numbers)) for sizes in self.sizes)
        links = np.frombuffer(b"".join(map(self.links.__getitem__, numbers)), np.int64)
        return first, second, links, "".join(map(self.groups.__getitem__, numbers))[:-1]


def _align_texts(batches: Iterator[pa.RecordBatch], models: Broadcast) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills all cores.
    aligner = Aligner(models.value)
    names = ["key", "times", "n_a", "n_b", "groups_sha256", "links"]
    for batch in batches:
        # Links of a few texts at a time, however many the batch holds.
        for start in range(0, batch.num_rows, BATCH_TEXTS):
            some, rows = batch.slice(start, BATCH_TEXTS), []
            for text in some.column(2):
                first, second, links, groups = aligner.align(text.as_py())
                rows.append((first, second, hashlib.sha256(groups.encode()).hexdigest() if groups else "", links))
            *measures, links = zip(*rows, strict=True)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, links)], dtype=np.int32), np.concatenate(links))
            yield pa.RecordBatch.from_arrays([*some.columns[:2], *map(pa.array, measures), lists], names=names)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sums() -> pa.RecordBatch:
        table = pa.table([np.concatenate(held), np.concatenate(weights)], names=["link", "times"])
        counted = table.group_by("link", use_threads=False).aggregate([("times", "sum")]).combine_chunks()
        return pa.RecordBatch.from_arrays([counted["link"].chunk(0), counted["times_sum"].chunk(0)], names=["link", "n"])

    held, weights, size = [], [], 0
    for batch in batches:
        links = batch.column(1)
        lengths = links.value_lengths().to_numpy(zero_copy_only=False)
        held.append(links.flatten().to_numpy())
        weights.append(np.repeat(batch.column(0).to_numpy(), lengths))
        size += len(held[-1])
        if size >= COUNTED_LINKS:
            yield sums()
            held, weights, size = [], [], 0
    if size:
        yield sums()


def _measure(batches: Iterator[pa.RecordBatch], counted: Broadcast) -> Iterator[pa.RecordBatch]:
    known, counts, best = counted.value
    for batch in batches:
        links = batch.column(batch.schema.get_field_index("links"))
        lengths = links.value_lengths().to_numpy(zero_copy_only=False)
        place = np.searchsorted(known, links.flatten().to_numpy())
        before = np.concatenate([[0], np.cumsum(lengths)])
        sums = [np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])[before] for values in (best, counts)]
        columns = [batch.column(name) for name in ("key", "n_a", "n_b", "groups_sha256")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(lengths.astype(np.int64)), *(pa.array(np.diff(column)) for column in sums)],
            names=["key", "n_a", "n_b", "groups_sha256", "n_links", "n_best", "count_sum"],
        )


@dataclass(frozen=True)
class Alignment:
    """What two tokenizers make of a corpus.

    ``texts`` has a row for each distinct text: key, a digest of the text, times (how
    often it occurs), n_a, n_b, groups_sha256 and links. ``pairs`` has a row for each
    pair of linked tokens: a_id, b_id and n, the number of its links in the corpus.
    """

    texts: DataFrame
    pairs: DataFrame


def _text_key(text_col: str) -> Column:
    return F.unhex(F.sha2(F.col(text_col).cast("binary"), 256))


def align_corpus(documents: DataFrame, first_file: str, second_file: str, text_col: str = "text") -> Alignment:
    """Encode every distinct text with both tokenizers and link the tokens that end together.

    A file is a byte-level vocabulary of the tokenizers library (``.json``) or one of
    sentencepiece with byte fallback (``.model``). Every text is encoded with a space
    in front, without special tokens; their names inside texts are plain text.

    Null and empty texts are left out. A text that one of the tokenizers doesn't spell
    back exactly has no tokens.
    """
    spark = documents.sparkSession
    models = []
    for name in (first_file, second_file):
        with open(name, "rb") as file:
            models.append((file.read(), name))
    texts = documents.select(F.col(text_col).cast("string").alias("text")).where("text <> ''")
    distinct = texts.groupBy("text").agg(F.count("*").alias("times")).select(_text_key("text").alias("key"), "times", "text")
    folder = new_work_folder(spark, "aligned_texts")
    distinct.mapInArrow(
        partial(_align_texts, models=spark.sparkContext.broadcast(tuple(models))),
        "key binary, times long, n_a long, n_b long, groups_sha256 string, links array<long>",
    ).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    counted = aligned.select("times", "links").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    return Alignment(aligned, counted.select(F.shiftright("link", 32).alias("a_id"), F.col("link").bitwiseAND((1 << 32) - 1).alias("b_id"), "n"))


def measure_alignment(
    documents: DataFrame, first_file: str, second_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: how the two tokenizers cut its text.

    Columns are ``id_col``, n_a and n_b (tokens of both kinds), n_groups, n_links, n_best
    (links that are the most frequent of their second token, ties included), count_sum
    (the corpus-wide counts of its links, summed up) and groups_sha256, a digest of the
    groups. Texts that are null or empty, or that one of the tokenizers doesn't spell
    back exactly, have zeros and an empty digest. Repeated rows come back repeated.
    """
    alignment = align_corpus(documents, first_file, second_file, text_col)
    pairs = alignment.pairs.toArrow()
    first, second, counts = (pairs.column(name).to_numpy() for name in ("a_id", "b_id", "n"))
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    links = first << 32 | second
    order = np.argsort(links)
    counted = documents.sparkSession.sparkContext.broadcast((links[order], counts[order], (counts == most[second])[order]))
    measured = alignment.texts.mapInArrow(
        partial(_measure, counted=counted),
        "key binary, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long",
    )
    named = documents.select(F.col(id_col).alias("id"), _text_key(text_col).alias("key")).join(measured, "key", "left")
    # Every group ends with its only link.
    measures = {"n_a": "n_a", "n_b": "n_b", "n_groups": "n_links", "n_links": "n_links", "n_best": "n_best", "count_sum": "count_sum"}
    numbers = [F.coalesce(column, F.lit(0)).alias(name) for name, column in measures.items()]
    return named.select(F.col("id").alias(id_col), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
