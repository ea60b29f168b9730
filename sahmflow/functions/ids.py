"""Deterministic identifiers and work buckets.

Ids are hashes of the row's key rather than random UUIDs, so a recomputed
task (after an executor is lost) or a rerun produces the same id, and the
trades table and both ledgers agree without caching anything in between.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sahmflow.functions.calendar import _col


def trade_id(*key_cols) -> Column:
    """UUID-shaped text from the MD5 of the key columns.

    The key is serialised with ``to_json`` so distinct keys never produce the
    same input text, whatever characters the codes contain."""
    h = F.md5(F.to_json(F.struct(*[_col(c) for c in key_cols])))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


def bucket_of(code, n: int) -> Column:
    """Stable bucket in ``[0, n)`` from a 64-bit hash of the code."""
    if n < 1:
        raise ValueError("bucket count must be positive")
    return F.pmod(F.xxhash64(_col(code)), F.lit(n)).cast("int")
