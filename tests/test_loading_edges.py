"""Loads that once could lose or mangle rows: trades of another day in a file,
unusual file names and headers, empty tables, and saving in place."""

from __future__ import annotations

import os

import pytest

from sahmflow.plans import ingest, landing, snapshots
from sahmflow.schemas import RAW_EXECUTION_COLUMNS, SNAPSHOT_COLUMNS
from sahmflow.sources.tables import read_if_stored


def _line(day: int, buyer: str, minute: int = 0, hour: int = 9) -> dict[str, str]:
    values = [day // 1000000, day // 10000 % 100, day // 100 % 100, day % 100, hour, minute, "S1", buyer, "X", 10, 100.0, ""]
    return dict(zip(RAW_EXECUTION_COLUMNS, map(str, values), strict=True))


def _write(folder: str, name: str, lines: list[dict], columns: list[str] = RAW_EXECUTION_COLUMNS) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("|".join(columns) + "\n")
        file.writelines("|".join(line.get(name, "more") for name in columns) + "\n" for line in lines)


def _buyers(spark, store) -> list[str]:
    return sorted(row.buyer for row in ingest.read_trades(spark, store).collect())


def test_a_later_file_with_a_trade_of_an_earlier_day_keeps_the_stored_trades(spark, scratch_dir):
    folder, store = f"{scratch_dir}/landing", ingest.TradeStore.under(f"{scratch_dir}/store")
    watch = spark.createDataFrame([("A",), ("late",)], "shcode string")
    _write(folder, "13990701.csv", [_line(13990701, name) for name in "ABC"])
    ingest.ingest_incremental(spark, folder, watch, store)
    _write(folder, "13990702.csv", [_line(13990701, "late"), _line(13990702, "D")])
    for _ in range(2):  # the second run adds nothing
        ingest.ingest_incremental(spark, folder, watch, store)
        assert _buyers(spark, store) == ["A", "B", "C", "D", "late"]
        assert ingest.read_ledger(spark, store, "buyer").count() == 2


def test_one_run_over_many_landings_equals_a_run_after_each(spark, scratch_dir):
    watch = spark.createDataFrame([("A",), ("B",), ("C",)], "shcode string")
    # The first file holds a trade of the 3rd, so the file of the 2nd is skipped, whatever it holds.
    landings = {"13990701.csv": [_line(13990701, "A"), _line(13990703, "B")], "13990702.csv": [_line(13990702, "C"), _line(13990709, "C")],
                "13990704.csv": [_line(13990704, "A")]}
    stores = [ingest.TradeStore.under(f"{scratch_dir}/{name}") for name in ("each", "once")]
    for day, (name, lines) in enumerate(landings.items()):
        _write(f"{scratch_dir}/landing", name, lines)
        os.utime(f"{scratch_dir}/landing/{name}", (1_600_000_000 + day, 1_600_000_000 + day))
        ingest.ingest_incremental(spark, f"{scratch_dir}/landing", watch, stores[0])
        ingest.catch_up_ledger(spark, f"{scratch_dir}/landing", watch, ingest.TradeStore.under(f"{scratch_dir}/own"), "buyer")
    ingest.ingest_incremental(spark, f"{scratch_dir}/landing", watch, stores[1])
    ingest.catch_up_ledger(spark, f"{scratch_dir}/landing", watch, ingest.TradeStore.under(f"{scratch_dir}/own_once"), "buyer")
    stores += [ingest.TradeStore.under(f"{scratch_dir}/{name}") for name in ("own", "own_once")]
    for store in stores:
        assert sorted(row.buyer for row in ingest.read_ledger(spark, store, "buyer").collect()) == ["A", "A", "B"]
    assert _buyers(spark, stores[0]) == _buyers(spark, stores[1]) == ["A", "A", "B"]


def test_names_with_blanks_and_signs_load(spark, scratch_dir):
    folder, store = f"{scratch_dir}/landing", ingest.TradeStore.under(f"{scratch_dir}/store")
    _write(folder, "13990701 v+2é.csv", [_line(13990701, "A")])
    ingest.ingest_incremental(spark, folder, spark.createDataFrame([("A",)], "shcode string"), store)
    assert _buyers(spark, store) == ["A"]


def test_archive_keeps_odd_values_and_sets_unreadable_rows_aside(spark, scratch_dir):
    # All values are made up: delimiters, quotes, line feeds and blanks inside them are on purpose.
    names = ['"a|b ""c"" \n d"', " blank ", '""', "é"]
    lines = [_line(13990701, name, minute=i) for i, name in enumerate(names)]
    lines[2]["TECNCL"], lines[3]["TESHRS"] = '""', ""
    bad = [_line(13990702, "bad") | {"TESHRS": "many"}, _line(13990702, "bad") | {"TEPRCE": "1,5"}, _line(13990702, "good")]
    _write(f"{scratch_dir}/landing", "13990701 é+.csv", lines)
    _write(f"{scratch_dir}/landing", "13990702.csv", bad, ["NOTE", *RAW_EXECUTION_COLUMNS[::-1]])
    open(f"{scratch_dir}/landing/13990703.csv", "w").close()
    archive, quarantine = ingest.archive_files(spark, f"{scratch_dir}/landing", f"{scratch_dir}/archive")
    assert archive.columns == [*RAW_EXECUTION_COLUMNS, "source_file"]
    found = {row.TEBAC: row for row in archive.collect()}
    assert set(found) == {'a|b "c" \n d', " blank ", "", "é", "good"}
    assert [found[name].TECNCL for name in (" blank ", "")] == [None, ""] and found["é"].TESHRS is None
    assert found["é"].source_file == "13990701 é+.csv" and found["good"].source_file == "13990702.csv"
    aside = quarantine.collect()
    assert [row.source_file for row in aside] == ["13990702.csv"] * 2 and {"many" in row.row for row in aside} == {True, False}


def test_a_load_works_after_one_without_trades(spark, scratch_dir):
    folder, store = f"{scratch_dir}/landing", ingest.TradeStore.under(f"{scratch_dir}/store")
    watch = spark.createDataFrame([("A",)], "shcode string")
    _write(folder, "13990701.csv", [_line(13990701, "A", hour=15)])  # after hours
    ingest.ingest_incremental(spark, folder, watch, store)
    assert landing.mark_value(spark, store.trades) == 13800101
    assert _buyers(spark, store) == [] and ingest.read_ledger(spark, store, "seller").count() == 0
    _write(folder, "13990702.csv", [_line(13990702, "A")])
    ingest.ingest_incremental(spark, folder, watch, store)
    assert _buyers(spark, store) == ["A"]


def test_line_feeds_and_quotes_in_snapshot_values(spark, scratch_dir):
    folder = f"{scratch_dir}/registry"
    os.makedirs(folder)
    for name, value in (("13990701.csv", 'a"b'), ("13990801.csv", '"a""\nb"')):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(",".join(SNAPSHOT_COLUMNS) + f"\nC1,{value},13600101,T,B001,1\n")
    report, changed = snapshots.delta_report_from_files(spark, folder, f"{scratch_dir}/report")
    assert changed == 0 and report.columns == SNAPSHOT_COLUMNS


def test_a_damaged_version_index_is_an_error(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/index")
    with open(f"{scratch_dir}/index/part-0.parquet", "w", encoding="utf-8") as file:
        file.write("made up for this test, not Parquet")
    assert read_if_stored(spark, f"{scratch_dir}/none") is None
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_stored(spark, f"{scratch_dir}/index")
