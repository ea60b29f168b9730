"""Count the tokens of whole texts without keeping the tokens.

Texts are encoded in Arrow functions that return lengths only. A text is cut at
single spaces between two other characters: the vocabularies used here start a
new token there in any case, so the counts of the parts add up to the count of
the whole. Each part is encoded once and its length remembered, and new parts
go to the tokenizer in batches of about ``BATCH_CHARS`` characters, so one very
long text neither holds up a batch nor needs more memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 1_000_000
REMEMBERED = 200_000
#: sentencepiece writes a space as this character, so one in the text is a space too.
_SPACE = "▁"
_SAFE = re.compile(rf"(?<=[^ {_SPACE}]) (?=[^ {_SPACE}])")


def _piece_lengths(model: bytes) -> Callable[[list[str]], list[int]]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def _json_lengths(model: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(encoding.ids) for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _parts(text: str) -> list[str]:
    """Cut a text at its safe spaces; the space itself goes, as each part gets one of its own."""
    if "  " in text or _SPACE in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE.split(text)
    return text.split(" ")


def _count(batches: Iterator[pa.RecordBatch], model: bytes, pieces: bool) -> Iterator[pa.RecordBatch]:
    lengths = _piece_lengths(model) if pieces else _json_lengths(model)
    known: dict[str, int] = {"": 0}

    def learn(parts: set[str]) -> None:
        waiting, chars = [], 0
        for part in parts:
            waiting.append(part)
            chars += len(part)
            if chars >= BATCH_CHARS:
                known.update(zip(waiting, lengths(waiting), strict=True))
                waiting, chars = [], 0
        known.update(zip(waiting, lengths(waiting), strict=True))

    for batch in batches:
        counts = np.zeros(batch.num_rows, np.int64)
        column = batch.column(1)
        first = 0
        while first < len(column):
            texts, chars = [], 0
            while first + len(texts) < len(column) and chars < BATCH_CHARS:
                text = column[first + len(texts)].as_py() or ""
                texts.append(_parts(text) if pieces else [text])
                chars += len(text)
            if len(known) > REMEMBERED:
                known = {"": 0}
            learn(set().union(*texts).difference(known))
            for row, parts in enumerate(texts, first):
                counts[row] = sum(map(known.__getitem__, parts))
            first += len(texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(counts)], names=["id", "n_bytes", "n_tokens"]
        )


def count_tokens(
    documents: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, n_bytes, n_tokens and over_limit.

    ``model_file`` is a sentencepiece ``.model`` with a space before the first
    word and no normalisation, or a ``.json`` of the tokenizers library, whose
    texts are encoded whole. The driver reads it and sends it to the tasks.
    Counts are those of the library, without begin, end or other added tokens.

    A null text counts as empty, with 0 bytes and tokens. Repeated rows come
    back repeated, and an empty table gives no rows.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    counted = texts.mapInArrow(
        partial(_count, model=model, pieces=model_file.endswith(".model")), "id long, n_bytes long, n_tokens long"
    )
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
