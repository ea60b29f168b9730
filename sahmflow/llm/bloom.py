"""Blocked Bloom filters as small tables, probed by a broadcast join.

A key maps to one block of four 64-bit words and to one bit in each word. A
filter is a table of at most ``MOST_BLOCKS`` blocks, about 10 MB, whatever the
number of keys, so it is safe to broadcast. Past about two million keys more
keys pass by chance; callers remove those with an exact join, so results never
depend on the filter's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 17
#: Numbers that are sent to every task as they are; about 32 MB there.
SENT_KEYS = 1_000_000
_WORDS = 4
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    table: DataFrame
    blocks: int


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bit(key: Column, word: int) -> Column:
    """The key's bit in one word of its block, as a long with that bit set."""
    place = F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def build_filter(keys: DataFrame, key: str) -> BloomFilter:
    """A filter of every non-null value of column ``key``."""
    keys = keys.select(F.col(key).alias("_key")).where("_key IS NOT NULL")
    wanted = max(1, keys.count() * _BITS_PER_KEY // (64 * _WORDS))
    blocks = min(MOST_BLOCKS, 1 << (wanted - 1).bit_length())
    words = [F.bit_or(_bit(F.col("_key"), word)).alias(f"_word{word}") for word in range(_WORDS)]
    return BloomFilter(keys.groupBy(_block(F.col("_key"), blocks).alias("_block")).agg(*words), blocks)


def unused_name(rows: DataFrame, name: str) -> str:
    """The name, with more underscores in front if a column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_possible(rows: DataFrame, key: Column, keys: BloomFilter, name: str) -> DataFrame:
    """Add boolean column ``name``: false only where the key is surely not in the filter."""
    probe = unused_name(rows, "_probe")
    block, *words = (unused_name(rows, column) for column in keys.table.columns)
    hit = F.lit(True)
    for number, word in enumerate(words):
        bit = _bit(F.col(probe), number)
        hit = hit & (F.col(word).bitwiseAND(bit) == bit)
    columns = [F.col(f"`{column}`") for column in rows.columns]
    probed = rows.withColumn(probe, key).withColumn(block, _block(F.col(probe), keys.blocks))
    return probed.join(F.broadcast(keys.table.toDF(block, *words)), block, "left").select(
        *columns, (F.col(probe).isNotNull() & F.coalesce(hit, F.lit(False))).alias(name)
    )


def rows_with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key``, a number, is among the values of the same column of ``keys``.

    Equals a left semi join. Up to ``SENT_KEYS`` keys are counted and then sent
    to all tasks. Beyond that, only rows that pass a filter are shuffled.
    """
    known = keys.select(key).distinct()
    if known.count() <= SENT_KEYS:
        return rows.join(F.broadcast(known), key, "left_semi").select(*(F.col(f"`{column}`") for column in rows.columns))
    name = unused_name(rows, "_possible")
    possible = with_possible(rows, F.col(key), build_filter(known, key), name).where(name)
    return possible.join(known, key, "left_semi").select(*(F.col(f"`{column}`") for column in rows.columns))
