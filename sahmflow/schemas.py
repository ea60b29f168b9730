"""Fixed schemas of the trade data.

Daily files are read with these schemas by column name, never inferred, so a
malformed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_EXECUTION_FIELDS = [
    ("TECENT", T.IntegerType()), ("TEYY", T.IntegerType()),
    ("TEMM", T.IntegerType()), ("TEDD", T.IntegerType()),
    ("TEHH", T.IntegerType()), ("TEMN", T.IntegerType()),
    ("TESYMB", T.StringType()), ("TEBAC", T.StringType()),
    ("TESAC", T.StringType()), ("TESHRS", T.LongType()),
    ("TEPRCE", T.DoubleType()), ("TECNCL", T.StringType()),
]
RAW_EXECUTION_COLUMNS = [n for n, _ in RAW_EXECUTION_FIELDS]

RAW_EXECUTION_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_EXECUTION_FIELDS])

# Minute trades, in stored column order.
TRADE_COLUMNS = ["timeuuid", "buyer", "freq", "price", "seller", "symbol", "time"]
TRADE_KEY = ["time", "symbol", "seller", "buyer"]
TRADE_SCHEMA = T.StructType([
    T.StructField("timeuuid", T.StringType()), T.StructField("buyer", T.StringType()),
    T.StructField("freq", T.LongType()), T.StructField("price", T.DoubleType()),
    T.StructField("seller", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("time", T.LongType()),
])

# Per-side ledgers: trades of watched holders without the counterparty.
BUYER_LEDGER_COLUMNS = ["timeuuid", "time", "symbol", "buyer", "freq", "price"]
SELLER_LEDGER_COLUMNS = ["timeuuid", "time", "symbol", "seller", "freq", "price"]


def ledger_schema(side: str) -> T.StructType:
    """Schema of the buyer or seller ledger, for reading one that may be empty."""
    columns = BUYER_LEDGER_COLUMNS if side == "buyer" else SELLER_LEDGER_COLUMNS
    return T.StructType([TRADE_SCHEMA[name] for name in columns])


SCORE_SCHEMA = T.StructType([
    T.StructField("shcode", T.StringType()), T.StructField("t", T.DoubleType()),
    T.StructField("nplus", T.DoubleType()), T.StructField("ratio", T.DoubleType()),
])

# Registry snapshot data columns, compared by position.
SNAPSHOT_COLUMNS = ["CICODE", "CINAME", "CIBORN", "CICITY", "CIBRKR", "CIBAL"]

# Default mark of an empty trades table: the first day of 1380.
EMPTY_MARK_DAY = 13800101
# Last trading hour that counts; 13:59 passes and 14:00 does not.
LAST_TRADING_HOUR = 13
# Stored scores above this ratio are winners.
WINNER_MIN_RATIO = 0.00001
