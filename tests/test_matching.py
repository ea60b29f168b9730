"""Lot matching: worked cases, and random lots against the sequential rule."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from sahmflow.functions.timekeys import MINUTES_PER_YEAR
from sahmflow.operators import matching, scoring

from greedy import match_group

LEG_SCHEMA = T.StructType([
    T.StructField("shcode", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()), T.StructField("time", T.LongType()),
    T.StructField("counterparty", T.StringType()), T.StructField("freq", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

DAY = 139701050000  # 1397/01/05, minute keys are DAY + HHmm


def _legs(spark, spec, shcode="H", symbol="S"):
    rows = []
    for i, (side, hhmm, q, p) in enumerate(spec):
        rows.append((shcode, symbol, side, DAY + hhmm, f"c{i:03d}", q, p))
    return spark.createDataFrame(rows, LEG_SCHEMA)


WORKED = [
    ("equal lots", [("B", 900, 10, 100.0), ("S", 1000, 10, 110.0)], 100, 1000, 1.666667),
    ("smaller sell", [("B", 900, 10, 100.0), ("S", 1000, 4, 110.0)], 40, 400, 0.666667),
    ("sell spans two buys", [("B", 900, 10, 100.0), ("B", 930, 5, 104.0), ("S", 1000, 8, 110.0)],
     60, 820, 1.5),
    ("latest sell chooses first",
     [("B", 900, 10, 100.0), ("S", 1000, 10, 110.0), ("S", 1100, 10, 130.0)], 300, 1000, 2.5),
    ("buy remainder discarded",
     [("B", 900, 10, 100.0), ("S", 1000, 5, 110.0), ("B", 1100, 10, 120.0), ("S", 1200, 4, 125.0)],
     70, 980, 1.166667),
    ("oversold at a loss", [("B", 900, 3, 100.0), ("S", 1000, 10, 90.0)], -30, 300, -0.5),
    ("break-even", [("B", 900, 10, 100.0), ("S", 1000, 10, 100.0)], 0, 1000, 0),
    ("same minute", [("B", 1000, 10, 100.0), ("S", 1000, 10, 110.0)], 0, 0, 0),
    ("sell before buy", [("S", 900, 10, 110.0), ("B", 1000, 10, 100.0)], 0, 0, 0),
]


@pytest.mark.parametrize("name,spec,t,nplus,per_minute", WORKED, ids=[w[0] for w in WORKED])
def test_worked_cases(spark, name, spec, t, nplus, per_minute):
    legs = _legs(spark, spec)
    row = matching.holder_symbol_returns(legs).collect()[0]
    assert row.t == pytest.approx(t) and row.nplus == pytest.approx(nplus)
    pm = matching.per_minute_symbol_returns(legs).collect()[0]
    assert pm.t == pytest.approx(per_minute, abs=1e-6) and pm.nplus == pytest.approx(nplus)
    score = scoring.holder_totals(matching.holder_symbol_returns(legs)).collect()[0]
    assert (score.ratio is None) == (nplus == 0)


def test_discount_one_nominal_year(spark):
    legs = spark.createDataFrame(
        [("H", "S", "B", 139701050900, "a", 1, 100.0), ("H", "S", "S", 139801050900, "b", 1, 220.0)],
        LEG_SCHEMA)
    row = matching.discounted_symbol_returns(legs, 0.2).collect()[0]
    assert row.t == pytest.approx(100.0) and row.nplus == pytest.approx(100.0)


def test_unusable_lots_are_dropped(spark):
    rows = [("H", "S", "B", DAY + 900, "a", None, 100.0), ("H", "S", "B", DAY + 901, "b", 0, 100.0),
            ("H", "S", "B", DAY + 902, "c", 5, None), ("H", "S", "S", DAY + 1000, "d", 5, 110.0),
            # made-up codes for the test: a trailing blank and a zero-width non-joiner make new holders
            ("H ", "S", "B", DAY + 900, "e", 5, 100.0), ("H‌", "S", "S", DAY + 1000, "f", 5, 110.0)]
    out = {r.shcode: r for r in matching.holder_symbol_returns(spark.createDataFrame(rows, LEG_SCHEMA)).collect()}
    assert set(out) == {"H", "H ", "H‌"}
    assert out["H"].t == 0 and out["H"].nplus == 0


def _random_groups(seed: int, groups: int, lots: int = 14, days: int = 40):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        n = rnd.randint(1, lots)
        minutes = [rnd.choice([900, 901, 930, 1000, 1001, 1100, 1200]) + 10000 * rnd.randint(0, days)
                   for _ in range(n)]
        for i in range(n):
            side = rnd.choice("BS")
            q = rnd.choice([1, 2, 3, 5, 10, 10, 20])
            p = float(rnd.choice([99, 100, 100, 101, 105, 110]))
            rows.append((f"H{g % 37}", f"S{g}", side, DAY + minutes[i], f"c{rnd.randint(0, 3)}{i}", q, p))
    return rows


def _by_group(rows):
    groups = {}
    for shcode, symbol, side, time, cp, q, p in rows:
        b, s = groups.setdefault((shcode, symbol), ([], []))
        (b if side == "B" else s).append((time, cp, q, p))
    return groups


def _minutes(sell, buy):
    def f(k):
        return (k // 10**8, k // 10**6 % 100, k // 10**4 % 100, k // 100 % 100, k % 100)
    a, b = f(sell), f(buy)
    return sum((x - y) * w for x, y, w in zip(a, b, (525600, 43800, 1440, 60, 1)))


@pytest.mark.parametrize("seed,lots,days", [(1, 14, 40), (2, 14, 40), (3, 14, 40), (4, 60, 1)],
                         ids=["sparse1", "sparse2", "sparse3", "dense"])
def test_random_lots_match_sequential_rule(spark, seed, lots, days):
    # "dense" puts up to 60 lots into 14 minutes, so many lots and many
    # segments share a minute.
    rows = _random_groups(seed, 300, lots, days)
    legs = spark.createDataFrame(rows, LEG_SCHEMA).repartition(7)
    got = {(r.shcode, r.symbol): r for r in matching.holder_symbol_returns(legs).collect()}
    pairs = sorted(tuple(r)[:9] for r in matching.matched_lot_pairs(legs).collect())
    disc = {(r.shcode, r.symbol): r for r in matching.discounted_symbol_returns(legs, 0.2).collect()}
    perm = {(r.shcode, r.symbol): r for r in matching.per_minute_symbol_returns(legs).collect()}
    qty = {(r.shcode, r.symbol): r for r in matching.matched_quantities(legs).collect()}
    monthly = {(r.shcode, r.sell_month): r for r in matching.monthly_returns(legs).collect()}
    expected_monthly = {}
    expected_pairs = []
    for (h, s), (buys, sells) in _by_group(rows).items():
        t, nplus, ps = match_group(buys, sells)
        assert got[(h, s)].t == pytest.approx(t, abs=1e-6)
        assert got[(h, s)].nplus == pytest.approx(nplus, abs=1e-6)
        expected_pairs += [(h, s) + p for p in ps]
        bought, sold = sum(b[2] for b in buys), sum(x[2] for x in sells)
        matched_total = sum(p[-1] for p in ps)
        assert (qty[(h, s)].bought, qty[(h, s)].sold, qty[(h, s)].matched) == (bought, sold, matched_total)
        assert qty[(h, s)].unmatched_bought == bought - matched_total
        for st, _, sp, _, _, bp, q in ps:
            t_m, n_m = expected_monthly.get((h, st // 10**6), (0.0, 0.0))
            expected_monthly[(h, st // 10**6)] = (t_m + q * (sp - bp), n_m + q * bp)
        dt, _, _ = match_group(buys, sells, lambda st, bt: 1.2 ** (-_minutes(st, bt) / MINUTES_PER_YEAR))
        assert disc[(h, s)].t == pytest.approx(dt, abs=1e-6)
        pt, _, _ = match_group(buys, sells,
                               lambda st, bt: 1 / _minutes(st, bt) if _minutes(st, bt) > 0 else 0.0)
        assert perm[(h, s)].t == pytest.approx(pt, abs=1e-6)
        assert perm[(h, s)].nplus == pytest.approx(nplus, abs=1e-6)
    assert pairs == sorted(expected_pairs)
    assert set(monthly) == set(expected_monthly)
    for k, (t_m, n_m) in expected_monthly.items():
        assert monthly[k].t == pytest.approx(t_m, abs=1e-6) and monthly[k].nplus == pytest.approx(n_m, abs=1e-6)


def test_results_ignore_input_partitioning(spark):
    rows = _random_groups(9, 200)
    a = matching.holder_symbol_returns(spark.createDataFrame(rows, LEG_SCHEMA).repartition(1)).collect()
    b = matching.holder_symbol_returns(spark.createDataFrame(rows, LEG_SCHEMA).repartition(13)).collect()
    def key(r):
        return (r.shcode, r.symbol)
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert key(x) == key(y) and math.isclose(x.t, y.t, abs_tol=1e-6)


def test_pairs_conserve_quantity(spark):
    rows = _random_groups(5, 200)
    legs = spark.createDataFrame(rows, LEG_SCHEMA)
    pairs = matching.matched_lot_pairs(legs)
    sold = {}
    for r in pairs.collect():
        k = (r.shcode, r.symbol, r.sell_time, r.sell_counterparty)
        sold[k] = sold.get(k, 0) + r.quantity
    freq = {(h, s, t, cp): q for h, s, side, t, cp, q, _ in rows if side == "S"}
    assert all(v <= freq[k] for k, v in sold.items())


def test_monthly_returns_split_one_buy_over_two_sell_months(spark):
    rows = [("H", "S", "B", 139701100900, "c1", 10, 100.0),
            ("H", "S", "S", 139701201000, "c2", 4, 110.0),
            ("H", "S", "S", 139702051000, "c3", 6, 120.0)]
    got = {r.sell_month: (r.t, r.nplus)
           for r in matching.monthly_returns(spark.createDataFrame(rows, LEG_SCHEMA)).collect()}
    # The latest sell chooses first: 6 of the buy go to month 2, the other 4 to month 1.
    assert got == {139701: (40.0, 400.0), 139702: (120.0, 600.0)}


def test_monthly_returns_add_up_to_holder_scores(spark, data_root):
    from pyspark.sql import functions as F
    from sahmflow.plans import scores
    for scale in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{scale}"
        months = (scores.holder_monthly_returns(spark, data_dir).groupBy("shcode")
                  .agg(F.sum("t").alias("mt"), F.sum("nplus").alias("mn")))
        whole = scores.holder_scores(spark, data_dir).join(months, "shcode", "left")
        def far(a, b):
            return F.abs(F.coalesce(a, F.lit(0.0)) - F.col(b)) > 1e-6 * F.greatest(F.lit(1.0), F.abs(b))
        off = whole.filter(far("mt", "t") | far("mn", "nplus"))
        assert off.count() == 0


def test_a_small_profit_is_exact_beside_a_large_turnover(spark):
    spec = [lot for i in range(100) for lot in (("B", 2 * i, 10**9 + 1, 1e6 + 0.25), ("S", 2 * i + 1, 10**9 + 1, 1e6 + 0.5))]
    legs = _legs(spark, [(side, 900 + at // 60 * 100 + at % 60, q, p) for side, at, q, p in spec])
    wanted = 100 * (10**9 + 1) * 0.25
    assert matching.holder_symbol_returns(legs).first().t == wanted
    assert matching.discounted_symbol_returns(legs, 0.0).first().t == wanted
    assert matching.monthly_returns(legs).first().t == wanted


def test_checkpointed_allocation_equals_the_plain_one(spark):
    legs = spark.createDataFrame(_random_groups(11, 60), LEG_SCHEMA)
    cols = ["shcode", "symbol", "side", "time", "counterparty", "lo", "matched"]
    plain = sorted(tuple(r) for r in matching.allocate(legs).select(*cols).collect())
    kept = sorted(tuple(r) for r in matching.allocate(legs, checkpoint=True).select(*cols).collect())
    assert plain == kept and any(r[-1] > 0 for r in plain)


def test_one_hot_holder_symbol_matches_the_sequential_rule(spark):
    # One holder and symbol with 12,000 lots over 300 minutes of one day
    # (about 40 lots a minute), beside a few small groups.
    rnd = random.Random(17)
    rows = []
    for i in range(12000):
        minute = 900 + rnd.randrange(300) // 60 * 100 + rnd.randrange(300) % 60
        rows.append(("HOT", "S", rnd.choice("BBS"), DAY + minute, f"c{i:05d}",
                     rnd.choice([1, 5, 10, 50]), float(rnd.choice([99, 100, 101]))))
    rows += _random_groups(23, 20)
    legs = spark.createDataFrame(rows, LEG_SCHEMA).repartition(8)
    got = {(r.shcode, r.symbol): r for r in matching.holder_symbol_returns(legs).collect()}
    pairs = sorted(tuple(r)[:9] for r in matching.matched_lot_pairs(legs).collect())
    expected_pairs = []
    for (h, s), (buys, sells) in _by_group(rows).items():
        t, nplus, ps = match_group(buys, sells)
        assert got[(h, s)].t == pytest.approx(t, rel=1e-9, abs=1e-6)
        assert got[(h, s)].nplus == pytest.approx(nplus, rel=1e-9, abs=1e-6)
        expected_pairs += [(h, s) + p for p in ps]
    assert pairs == sorted(expected_pairs)
    assert sum(1 for p in pairs if p[0] == "HOT") > 1000


def test_adversarial_lots_match_the_sequential_rule(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    lot = st.tuples(
        st.sampled_from(["H", "H ", "H‌"]),          # codes that differ only by a blank or U+200C
        st.sampled_from(["S", "s"]),
        st.sampled_from("BS"),
        st.sampled_from([900, 901, 1000]),           # few minutes: many ties
        st.sampled_from(["a", "b", None]),
        st.sampled_from([None, 0, -1, 1, 2, 5]),     # unusable quantities included
        st.sampled_from([None, 99.0, 100.0, 101.0]))  # and unusable prices

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(lot, min_size=1, max_size=40))
    def check(specs):
        # Lots of one trade key are unique, so keep the first of each key.
        seen, rows = set(), []
        for h, s, side, minute, cp, q, p in specs:
            if (h, s, side, minute, cp) not in seen:
                seen.add((h, s, side, minute, cp))
                rows.append((h, s, side, DAY + minute, cp, q, p))
        legs = spark.createDataFrame(rows, LEG_SCHEMA)
        usable = [r for r in rows if r[5] is not None and r[5] > 0 and r[6] is not None]
        got = {(r.shcode, r.symbol): r for r in matching.holder_symbol_returns(legs).collect()}
        qty = {(r.shcode, r.symbol): r for r in matching.matched_quantities(legs).collect()}
        groups = _by_group(usable)
        assert set(got) == set(groups) == set(qty)
        for key, (buys, sells) in groups.items():
            t, nplus, ps = match_group(buys, sells)
            assert got[key].t == pytest.approx(t, abs=1e-6)
            assert got[key].nplus == pytest.approx(nplus, abs=1e-6)
            assert qty[key].matched == sum(p[-1] for p in ps)

    check()
