"""The snapshot delta report over CSV version files written here."""

from __future__ import annotations

import os

from sahmflow.plans import snapshots
from sahmflow.schemas import SNAPSHOT_COLUMNS


def _write(folder: str, name: str, rows: list[tuple]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(",".join(SNAPSHOT_COLUMNS) + "\n")
        for row in rows:
            fh.write(",".join("" if v is None else v for v in row) + "\n")


def _versions(scratch_dir: str) -> str:
    folder = os.path.join(scratch_dir, "registry")
    os.makedirs(folder)
    # Made-up registry rows: code, name, birth day, city, broker, balance.
    _write(folder, "13990701.csv", [("C1", "N one", "13600101", "T", "B001", "1234"),
                                    ("C2", "N2", "13700101", None, "B002", "5.5"),
                                    ("C3", "N3", "13700101", "K", "B003", "7")])
    _write(folder, "13990705.csv", [("C9", "ignored", "13700101", "K", "B009", "1")])
    _write(folder, "13991001.csv", [("C1", "None", "13600101", "T", "B001", "1234.0"),
                                    ("C2", "N2", "13700101", None, "B002", "5.5"),
                                    ("C4", "N4", "13800101", "T", "B004", "8.25"),
                                    ("C4", "N4", "13800101", "T", "B004", "8.25")])
    return folder


def test_raw_text_report_counts_whitespace_free_changes(spark, scratch_dir):
    folder = _versions(scratch_dir)
    report, n = snapshots.delta_report_from_files(spark, folder, os.path.join(scratch_dir, "raw"))
    rows = sorted(tuple(r) for r in report.collect())
    # 'N one' cleans to 'None', which is text, not NULL; '1234' and '1234.0' differ as text.
    assert rows == [("C1", "None", "13600101", "T", "B001", "1234.0"),
                    ("C4", "N4", "13800101", "T", "B004", "8.25")]
    assert n == 2


def test_inferred_types_let_1234_match_1234_point_0(spark, scratch_dir):
    folder = _versions(scratch_dir)
    report, n = snapshots.delta_report_from_files(spark, folder, os.path.join(scratch_dir, "typed"),
                                                  infer=True)
    rows = sorted(tuple(r) for r in report.collect())
    # Both balance columns read as doubles, so C1's balance matches; only C4 is new.
    assert [r[0] for r in rows] == ["C4"] and n == 1
