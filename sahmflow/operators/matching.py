"""Lot matching: each holder's sells matched to earlier buys, latest sell first.

The rule, per holder and symbol, with lots taken newest first (time
descending; within a minute and side, lower price, then smaller quantity,
then smaller counterparty):

    s = newest open sell, b = newest open buy
    if b.time >= s.time: discard b with its remainder
    else: match q = min(open quantities); profit q*(s.price - b.price),
          cost q*b.price; reduce both
    stop when no open sell or buy is left

This is neither FIFO nor LIFO: the latest sell chooses first.

Set-based form
--------------
Read the lots in one order -- time descending, buys before sells within a
minute -- and keep two running totals: ``D`` of sell quantity (demand) and
``C`` of buy quantity (supply).  A buy can only serve sells read before it,
so the quantity matched after each buy obeys ``M = min(M_prev + freq, D)``,
which unrolls to

    M = C + least(0, running min of (D - C)).

Sells are served in reading order, so a sell with ``D_before`` quantity of
sells ahead of it gets ``clamp(M_final - D_before, 0, freq)``.

Matched buys and matched sells then both tile the stretch ``(0, M_final]``, so
one ordered pass over the upper ends of both gives every matched pair, in time
linear in the lots.

Scale
-----
Lots are shuffled once, by holder and symbol, and every later step keeps that
place: the ordered scan, the pairs and the sums per holder and symbol.  Lots
carry their counterparty only where the result names it.  The lots of one holder
in one symbol meet in one task, which sorts them and spills what exceeds its
memory; the holder's other symbols are spread over other tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sahmflow.functions.timekeys import MINUTES_PER_YEAR, nominal_minutes
from sahmflow.operators.trades import usable_legs
from sahmflow.sources.tables import shared_folder

GROUP = ["shcode", "symbol"]


def _minute_state(minute: DataFrame) -> DataFrame:
    """The ordered scan over (holder, symbol, minute) aggregates."""
    order = Window.partitionBy(*GROUP).orderBy(F.col("time").desc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*GROUP)
    step1 = minute.select(
        "*",
        F.sum("buy_qty").over(running).alias("c_thru"),
        (F.sum("sell_qty").over(running) - F.col("sell_qty")).alias("d_prev"))
    step2 = step1.withColumn(
        "gap_min", F.min(F.col("d_prev") - F.col("c_thru")).over(running))
    step3 = step2.withColumn(
        "m_after", F.col("c_thru") + F.least(F.lit(0), F.col("gap_min")))
    return step3.select(
        *minute.columns, "d_prev", "m_after",
        F.lag("m_after", 1, 0).over(order).alias("m_prev"),
        F.max("m_after").over(whole).alias("m_final"),
        F.min("low").over(whole).alias("base"))


def _minute_totals(lots: DataFrame) -> DataFrame:
    return (lots.groupBy(*GROUP, "time")
            .agg(F.sum(F.when(F.col("side") == "B", F.col("freq")).otherwise(F.lit(0)))
                 .cast("long").alias("buy_qty"),
                 F.sum(F.when(F.col("side") == "S", F.col("freq")).otherwise(F.lit(0)))
                 .cast("long").alias("sell_qty"),
                 F.min("price").alias("low")))


def _allocate_placed(legs: DataFrame) -> DataFrame:
    """``allocate`` for lots stored in buckets of holder, symbol and minute.

    The ordered scan runs over minute totals, so only these are shuffled, and the
    lots of a minute are served where they lie."""
    within = Window.partitionBy(*GROUP, "time", "side").orderBy("price", "freq", "counterparty")
    before = F.coalesce(F.sum("freq").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    usable = usable_legs(legs)
    state = _minute_state(_minute_totals(usable)).drop("buy_qty", "sell_qty", "low")
    joined = usable.withColumn("qty_before", before).join(state, [*GROUP, "time"], "inner")
    is_buy = F.col("side") == "B"
    lo = F.when(is_buy, F.col("m_prev")).otherwise(F.col("d_prev")) + F.col("qty_before")
    cap = F.when(is_buy, F.col("m_after")).otherwise(F.col("m_final"))
    return joined.select(*legs.columns, "base", lo.alias("lo"),
                         F.greatest(F.lit(0), F.least(F.col("freq"), cap - lo)).alias("matched"))


def _allocate_moved(legs: DataFrame, named: bool, gathered: bool) -> DataFrame:
    """``allocate`` with one shuffle of the lots, by holder and symbol, or none if they are ``gathered``."""
    party = ["counterparty"] if named else []
    lots = usable_legs(legs).select(*GROUP, "side", "time", *party, "freq", "price")
    lots = lots if gathered else lots.repartition(*GROUP)
    order = Window.partitionBy(*GROUP).orderBy(F.col("time").desc(), "side", "price", "freq", *party)
    through = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_buy = F.col("side") == "B"
    bought = F.when(is_buy, F.col("freq")).otherwise(F.lit(0))
    sold = F.when(is_buy, F.lit(0)).otherwise(F.col("freq"))
    totals = lots.select("*", F.sum(bought).over(through).alias("supply"), F.sum(sold).over(through).alias("demand"),
                         F.sum(bought).over(whole).alias("all_bought"), F.min("price").over(whole).alias("base"))

    def matched_until(supply: Column, frame) -> Column:
        gap = F.min(F.col("demand") - F.col("supply")).over(frame)
        return supply + F.least(F.lit(0), gap)

    state = totals.select(
        "*", matched_until(F.col("supply"), through).alias("m_after"),
        matched_until(F.col("supply") - bought, before).alias("m_prev"),
        matched_until(F.col("all_bought"), whole).alias("m_final"))
    lo = F.when(is_buy, F.col("m_prev")).otherwise(F.col("demand") - F.col("freq"))
    end = F.when(is_buy, F.col("m_after")).otherwise(F.least("demand", "m_final"))
    return state.select(*lots.columns, "base", lo.alias("lo"), F.greatest(F.lit(0), end - lo).alias("matched"))


def allocate(legs: DataFrame, checkpoint: bool = False, placed: bool = False, named: bool = True,
             gathered: bool = False) -> DataFrame:
    """Each usable lot with its matched quantity and its interval on the
    group's matched-quantity axis, ``(lo, lo + matched]``, and ``base``, the
    group's lowest price, from which profits are counted.

    With ``checkpoint`` the allocated lots are written to the session's
    checkpoint folder (which must be shared by the cluster), for callers
    that reuse them across several jobs; the lineage is cut there, so a lost
    executor does not replay the trade rollup.  A checkpoint drops the known
    partitioning (AQE plans report none), so it is off by default.

    ``placed`` says that the legs come from a table bucketed by holder, symbol
    and minute, so that its lots need no shuffle; ``gathered`` says so of a table
    bucketed by holder and symbol.  Without ``named`` the lots have no
    counterparty: it only orders lots of equal price and quantity, which then can
    stand for each other."""
    alloc = _allocate_placed(legs) if placed else _allocate_moved(legs, named, gathered)
    if checkpoint:
        shared_folder(legs.sparkSession)
        alloc = alloc.checkpoint()
    return alloc


def holder_symbol_returns(legs: DataFrame, placed: bool = False, gathered: bool = False) -> DataFrame:
    """Realized profit ``t`` and matched buy cost ``nplus`` per holder and
    symbol, each matched profit counted in full.

    With a weight of one no pairs are needed: ``nplus`` is the value of the
    matched buys and ``t`` that of the matched sells minus ``nplus``.  Both
    sides match the same quantity, so ``t`` sums prices above the group's
    lowest one, which keeps small profits exact beside large turnovers.  One
    row per holder and symbol having a usable lot.  ``placed`` and ``gathered`` are
    those of ``allocate``."""
    a = allocate(legs, placed=placed, named=False, gathered=gathered)
    above = F.col("matched") * (F.col("price") - F.col("base"))
    is_buy = F.col("side") == "B"
    return (a.groupBy(*GROUP)
            .agg(F.sum(F.when(is_buy, -above).otherwise(above)).cast("double").alias("t"),
                 F.sum(F.when(is_buy, F.col("matched") * F.col("price")).otherwise(F.lit(0.0)))
                 .cast("double").alias("nplus")))


def matched_quantities(legs: DataFrame) -> DataFrame:
    """Per holder and symbol: quantity bought and sold in usable lots, the
    quantity the matching pairs up, and what it leaves unmatched on each side
    (buys discarded or left over, sells with no earlier buy to meet).  One
    partial aggregate over the allocated lots."""
    a = allocate(legs, named=False)
    is_buy = F.col("side") == "B"
    zero = F.lit(0)
    totals = a.groupBy(*GROUP).agg(
        F.sum(F.when(is_buy, F.col("freq")).otherwise(zero)).alias("bought"),
        F.sum(F.when(is_buy, zero).otherwise(F.col("freq"))).alias("sold"),
        F.sum(F.when(is_buy, zero).otherwise(F.col("matched"))).alias("matched"))
    return totals.select(
        *GROUP, *[F.col(c).cast("long").alias(c) for c in ("bought", "sold", "matched")],
        (F.col("bought") - F.col("matched")).cast("long").alias("unmatched_bought"),
        (F.col("sold") - F.col("matched")).cast("long").alias("unmatched_sold"))


def open_quantities(legs: DataFrame) -> DataFrame:
    """Per holder and symbol, what the matching leaves of the buys: ``quantity``
    and its ``cost`` at the prices paid. Groups with nothing left are absent."""
    rest = F.col("freq") - F.col("matched")
    return (allocate(legs, named=False).filter((F.col("side") == "B") & (rest > 0)).groupBy(*GROUP)
            .agg(F.sum(rest).cast("long").alias("quantity"), F.sum(rest * F.col("price")).cast("double").alias("cost")))


def _matches(legs: DataFrame, named: bool = False) -> DataFrame:
    """Matched quantities with the sell lot ``s`` and the buy lot ``b`` they join.

    Going down the matched-quantity axis over the upper ends of all lots, the last
    sell and the last buy seen cover the stretch to the next end.  There is one row
    per usable lot, so groups without a match stay; rows that close no stretch have
    the quantity 0."""
    lots = allocate(legs, named=named)
    end = F.when(F.col("matched") > 0, F.col("lo") + F.col("matched")).otherwise(F.lit(0))
    down = Window.partitionBy(*GROUP).orderBy(F.col("end").desc(), "side")
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lot = F.struct("time", "price", *(["counterparty"] if named else []))
    sell = F.col("side") == "S"
    return lots.withColumn("end", end).select(
        *GROUP, F.last(F.when(sell, lot), ignorenulls=True).over(seen).alias("s"),
        F.last(F.when(~sell, lot), ignorenulls=True).over(seen).alias("b"),
        (F.col("end") - F.lead("end", 1, 0).over(down)).cast("long").alias("quantity"))


def matched_lot_pairs(legs: DataFrame) -> DataFrame:
    """Every matched (sell lot, buy lot) pair with its quantity and nominal
    holding minutes."""
    return (_matches(legs, named=True).filter(F.col("quantity") > 0)
            .select(*GROUP, F.col("s.time").alias("sell_time"), F.col("s.counterparty").alias("sell_counterparty"),
                    F.col("s.price").alias("sell_price"),
                    F.col("b.time").alias("buy_time"), F.col("b.counterparty").alias("buy_counterparty"),
                    F.col("b.price").alias("buy_price"), "quantity",
                    nominal_minutes("s.time", "b.time").alias("holding_minutes")))


def _weighted_returns(legs: DataFrame, weight) -> DataFrame:
    """Per holder and symbol, ``t = sum(w * q * (sell - buy price))`` and
    ``nplus = sum(q * buy price)`` over matched pairs, where the weight
    depends only on the pair's minutes.  Groups with lots but no match get zeros."""
    met = F.col("quantity") > 0
    profit = F.col("quantity") * (F.col("s.price") - F.col("b.price")) * weight(nominal_minutes("s.time", "b.time"))
    cost = F.col("quantity") * F.col("b.price")
    return (_matches(legs).groupBy(*GROUP)
            .agg(F.sum(F.when(met, profit).otherwise(F.lit(0.0))).cast("double").alias("t"),
                 F.sum(F.when(met, cost).otherwise(F.lit(0.0))).cast("double").alias("nplus")))


def monthly_returns(legs: DataFrame) -> DataFrame:
    """Realized profit ``t`` and matched buy cost ``nplus`` per holder and
    Jalali month (``yyyyMM``) of the sell each match belongs to, summed over
    symbols.  A buy's matched quantity can serve sells of several months; one
    row per holder and month with a match."""
    month = (F.col("s.time") / 1000000).cast("long")
    return (_matches(legs).filter(F.col("quantity") > 0).groupBy("shcode", month.cast("int").alias("sell_month"))
            .agg(F.sum(F.col("quantity") * (F.col("s.price") - F.col("b.price"))).cast("double").alias("t"),
                 F.sum(F.col("quantity") * F.col("b.price")).cast("double").alias("nplus")))


def discount_weight(annual_rate: float):
    """``(1 + rate) ^ (-minutes / 525600)``: a matched profit discounted over
    its nominal holding time; zero or negative times are used as they are."""
    def w(minutes: Column) -> Column:
        return F.pow(F.lit(1.0 + annual_rate), -minutes.cast("double") / MINUTES_PER_YEAR)
    return w


def per_minute_weight(minutes: Column) -> Column:
    """``1 / minutes``; a pair held zero or fewer nominal minutes adds nothing."""
    return F.when(minutes > 0, F.lit(1.0) / minutes.cast("double")).otherwise(F.lit(0.0))


def discounted_symbol_returns(legs: DataFrame, annual_rate: float = 0.2) -> DataFrame:
    return _weighted_returns(legs, discount_weight(annual_rate))


def per_minute_symbol_returns(legs: DataFrame) -> DataFrame:
    return _weighted_returns(legs, per_minute_weight)
