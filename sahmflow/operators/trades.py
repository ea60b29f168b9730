"""From raw executions to minute trades and per-holder lots.

All operators are ``DataFrame -> DataFrame`` and use only built-in
expressions, so filters reach the Parquet scan and the projections stay in
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sahmflow.functions.calendar import week_start_key
from sahmflow.functions.ids import trade_id
from sahmflow.functions.timekeys import day_of_key, minute_key
from sahmflow.schemas import LAST_TRADING_HOUR, TRADE_COLUMNS, TRADE_KEY


def is_valid_execution(last_hour: int = LAST_TRADING_HOUR):
    """Predicate of an execution that counts as a trade.

    Not cancelled (any non-NULL ``TECNCL``, even a blank, cancels) and at or
    before ``last_hour``; a NULL hour fails."""
    return F.col("TECNCL").isNull() & (F.col("TEHH") <= last_hour)


def valid_executions(raw: DataFrame, last_hour: int = LAST_TRADING_HOUR) -> DataFrame:
    """Executions that count as trades, all columns unchanged."""
    return raw.filter(is_valid_execution(last_hour))


def rejected_executions(raw: DataFrame, last_hour: int = LAST_TRADING_HOUR) -> DataFrame:
    """Executions that ``valid_executions`` drops, with the reason.

    ``cancelled`` wins over ``no_hour``, which wins over ``after_hours``.
    Together with ``valid_executions`` this is exactly the input bag."""
    reason = (F.when(F.col("TECNCL").isNotNull(), F.lit("cancelled"))
              .when(F.col("TEHH").isNull(), F.lit("no_hour"))
              .otherwise(F.lit("after_hours")))
    return (raw.filter(~F.coalesce(is_valid_execution(last_hour), F.lit(False)))
            .withColumn("reason", reason))


def with_time_key(raw: DataFrame) -> DataFrame:
    """Adds the minute key ``time``."""
    return raw.withColumn("time", minute_key("TECENT", "TEYY", "TEMM", "TEDD", "TEHH", "TEMN"))


def minute_rollup(valid: DataFrame, per: list[str] | None = None) -> DataFrame:
    """One trade per minute, symbol, seller and buyer.

    ``freq`` sums shares and ``price`` is the plain (not volume-weighted) mean;
    NULLs are skipped.  ``per`` adds grouping columns (for example the source
    file, when each file is rolled up on its own); they also enter the id.
    The aggregate is partial on the map side, so a hot account or symbol is
    combined before the shuffle."""
    per = list(per or [])
    keyed = with_time_key(valid).select(
        *per, "time", F.col("TESYMB").alias("symbol"), F.col("TESAC").alias("seller"),
        F.col("TEBAC").alias("buyer"), "TESHRS", "TEPRCE")
    rolled = keyed.groupBy(*per, "time", "symbol", "seller", "buyer").agg(
        F.sum("TESHRS").cast("long").alias("freq"),
        F.avg("TEPRCE").alias("price"))
    return rolled.select(
        trade_id(*per, "time", "symbol", "seller", "buyer").alias("timeuuid"),
        *per, *[c for c in TRADE_COLUMNS if c != "timeuuid"])


def partial_rollup(valid: DataFrame, per: list[str] | None = None) -> DataFrame:
    """Valid executions summed per minute-trade key (and ``per`` columns, for
    example the source file): share sum and count, price sum and count.

    Partials of several files or batches merge (``merge_partials``) into the
    same minute trades as one rollup of all their rows, so a file can be
    rolled up once and its partials used for several decisions."""
    per = list(per or [])
    keyed = with_time_key(valid).select(
        *per, "time", F.col("TESYMB").alias("symbol"), F.col("TESAC").alias("seller"),
        F.col("TEBAC").alias("buyer"), "TESHRS", "TEPRCE")
    return keyed.groupBy(*per, *TRADE_KEY).agg(
        F.sum("TESHRS").alias("freq_sum"), F.count("TESHRS").alias("freq_n"),
        F.sum("TEPRCE").alias("price_sum"), F.count("TEPRCE").alias("price_n"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Minute trades from partial sums: total shares (NULL when every share
    count was NULL), plain mean price, and the same hash id as
    ``minute_rollup``."""
    merged = partials.groupBy(*TRADE_KEY).agg(
        F.sum("freq_sum").alias("fs"), F.sum("freq_n").alias("fn"),
        F.sum("price_sum").alias("ps"), F.sum("price_n").alias("pn"))
    return merged.select(
        trade_id(*TRADE_KEY).alias("timeuuid"), "buyer",
        F.when(F.col("fn") > 0, F.col("fs")).cast("long").alias("freq"),
        F.try_divide(F.col("ps"), F.col("pn")).cast("double").alias("price"),
        "seller", "symbol", "time").select(*TRADE_COLUMNS)


def minute_trades(raw: DataFrame, last_hour: int = LAST_TRADING_HOUR) -> DataFrame:
    """Valid executions rolled up to minute trades (the stored trade table)."""
    return minute_rollup(valid_executions(raw, last_hour)).select(*TRADE_COLUMNS)


def with_trade_day(trades: DataFrame) -> DataFrame:
    """Adds the Jalali ``day`` of each trade, the table's storage partition."""
    return trades.withColumn("day", day_of_key("time").cast("int"))


def trade_legs(trades: DataFrame) -> DataFrame:
    """Each trade as a buy lot of its buyer and a sell lot of its seller.

    One scan, no union: ``inline`` of a two-element array.  A self-trade gives
    both lots; NULLs are kept."""
    buy = F.struct(F.col("buyer").alias("shcode"), F.col("symbol"), F.lit("B").alias("side"),
                   F.col("time"), F.col("seller").alias("counterparty"),
                   F.col("freq"), F.col("price"))
    sell = F.struct(F.col("seller").alias("shcode"), F.col("symbol"), F.lit("S").alias("side"),
                    F.col("time"), F.col("buyer").alias("counterparty"),
                    F.col("freq"), F.col("price"))
    return trades.select(F.inline(F.array(buy, sell)))


def ledger_legs(buyer_ledger: DataFrame, seller_ledger: DataFrame) -> DataFrame:
    """Lots from the two side ledgers; the counterparty is not known there."""
    none = F.lit(None).cast("string")
    buys = buyer_ledger.select(F.col("buyer").alias("shcode"), "symbol", F.lit("B").alias("side"),
                               "time", none.alias("counterparty"), "freq", "price")
    sells = seller_ledger.select(F.col("seller").alias("shcode"), "symbol", F.lit("S").alias("side"),
                                 "time", none.alias("counterparty"), "freq", "price")
    return buys.unionByName(sells)


def usable_legs(legs: DataFrame) -> DataFrame:
    """Drops lots the matching cannot use: NULL key, time, quantity or price,
    or a quantity that is not positive."""
    return legs.filter(F.col("shcode").isNotNull() & F.col("symbol").isNotNull()
                       & F.col("time").isNotNull() & F.col("price").isNotNull()
                       & F.col("freq").isNotNull() & (F.col("freq") > 0))


def holder_trades(trades: DataFrame, code: str) -> DataFrame:
    """Trades in which ``code`` (compared exactly) is buyer or seller."""
    return trades.filter((F.col("buyer") == F.lit(code)) | (F.col("seller") == F.lit(code)))


def holder_symbols(legs: DataFrame) -> DataFrame:
    """Distinct symbols each holder traded on either side."""
    return legs.select(F.col("shcode").alias("code"), "symbol").distinct()


def last_sell_times(legs: DataFrame) -> DataFrame:
    """Latest sell minute per holder and symbol."""
    return (legs.filter(F.col("side") == "S").groupBy("shcode", "symbol")
            .agg(F.max("time").alias("last_sell_time")))


def eligible_buys(legs: DataFrame) -> DataFrame:
    """Buy lots strictly before the holder's last sell of that symbol.

    A grouped max joined back on ``(shcode, symbol)``; both sides are
    partial-aggregated or filtered before the shuffle."""
    last = last_sell_times(legs)
    buys = legs.filter(F.col("side") == "B")
    return (buys.join(last, ["shcode", "symbol"], "inner")
            .filter(F.col("time") < F.col("last_sell_time"))
            .select("shcode", "symbol", "time", "counterparty", "freq", "price"))


def lot_sequence(legs: DataFrame) -> DataFrame:
    """Numbers each holder's usable lots per symbol and side, newest first.

    Within a minute: lower price, then smaller quantity, then smaller
    counterparty (code-point order).  Lots are shuffled once; those of one holder,
    symbol and side are sorted in one task, which spills what exceeds its memory."""
    newest = Window.partitionBy("shcode", "symbol", "side").orderBy(F.col("time").desc(), "price", "freq", "counterparty")
    return usable_legs(legs).select(*legs.columns, F.row_number().over(newest).alias("seq"))


def file_ingest_audit(raw: DataFrame, last_hour: int = LAST_TRADING_HOUR) -> DataFrame:
    """Per source file: raw, valid and cancelled rows, and minute trades made.

    Distinct trades are counted exactly with a two-level aggregate (distinct
    keys per file first), which keeps a hot file's work spread over tasks."""
    ok = F.coalesce(is_valid_execution(last_hour), F.lit(False))
    counts = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(ok, F.lit(1))).alias("valid_rows"),
        F.count(F.when(F.col("TECNCL").isNotNull(), F.lit(1))).alias("cancelled_rows"))
    trades = (with_time_key(raw.filter(ok))
              .select("source_file", "time", "TESYMB", "TESAC", "TEBAC").distinct()
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("trades")))
    return (counts.join(trades, "source_file", "left")
            .select("source_file",
                    F.expr("try_cast(substring(source_file, 1, 8) as int)").alias("file_day"),
                    F.col("raw_rows").cast("long"), F.col("valid_rows").cast("long"),
                    F.col("cancelled_rows").cast("long"),
                    F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades")))


def weekly_symbol_activity(trades: DataFrame) -> DataFrame:
    """Per symbol and Jalali week (Saturday to Friday, named by its Saturday):
    shares traded, minute trades, and distinct holders on either side.

    Holders are made distinct per (symbol, week, holder) first, shuffled on
    all three, so a hot symbol's holders are spread over many tasks.  Those
    rows and the trades then meet in one partial aggregate per (symbol,
    week): a union, so the result needs no join and no second shuffle of
    the totals."""
    keyed = (trades.filter(F.col("time").isNotNull())
             .select("symbol", week_start_key(day_of_key("time")).alias("week_start"),
                     "freq", "buyer", "seller"))
    per_trade = keyed.select("symbol", "week_start", "freq", F.lit(1).alias("_trade"),
                             F.lit(0).alias("_holder"))
    per_holder = (keyed.select("symbol", "week_start",
                               F.explode(F.array("buyer", "seller")).alias("holder"))
                  .filter(F.col("holder").isNotNull()).distinct()
                  .select("symbol", "week_start", F.lit(None).cast("long").alias("freq"),
                          F.lit(0).alias("_trade"), F.lit(1).alias("_holder")))
    return (per_trade.unionByName(per_holder).groupBy("symbol", "week_start")
            .agg(F.sum("freq").cast("long").alias("shares"),
                 F.sum("_trade").cast("long").alias("trades"),
                 F.sum("_holder").cast("long").alias("holders")))


def merge_files(raw: DataFrame) -> DataFrame:
    """Executions of all files, without ``source_file``, in which rows that were
    sent again count once: each as often as in the one file that repeats it most.

    Counting is partial on the map side, so a row repeated very often is never
    gathered, and it is repeated again in steps of bounded size."""
    columns = [name for name in raw.columns if name != "source_file"]
    per_file = raw.groupBy(*columns, "source_file").agg(F.count("*").alias("_times"))
    most = per_file.groupBy(*columns).agg(F.max("_times").alias("_times"))

    def numbers(count) -> Column:
        return F.explode(F.sequence(F.lit(1).cast("long"), count))

    step = 10_000
    stepped = most.withColumn("_step", numbers(F.ceil(F.col("_times") / step)))
    left = F.least(F.lit(step).cast("long"), F.col("_times") - (F.col("_step") - 1) * step)
    return stepped.withColumn("_copy", numbers(left)).select(*columns)
