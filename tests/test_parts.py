"""A stored copy that follows a table's versions part by part. Rows are made up for the tests."""

from __future__ import annotations

import pytest

from sahmflow.sources import parts

SCHEMA = "code string, name string, city string"


def _version(spark, *rows):
    return spark.createDataFrame([tuple(row) for row in rows], SCHEMA)


def _same(spark, root, version):
    stored = parts.read_copy(spark, root, version.schema)
    return sorted(map(str, stored.collect())) == sorted(map(str, version.collect()))


def test_repeated_rows_nulls_and_reruns(spark, scratch_dir):
    root = f"{scratch_dir}/copy"
    a, b, c = ("a", "x", None), ("b", None, "x"), ("b", "x", None)
    steps = [(_version(spark, a, a, b), (0, 3, 0, 3)), (_version(spark, c, a, b), (3, 1, 1, 3)),
             (_version(spark, b, c, a), (3, 0, 0, 3)), (_version(spark), (3, 0, 3, 0)), (_version(spark, b), (0, 1, 0, 1))]
    for version, expected in steps:
        change = parts.sync_copy(version, root, "code", 4)
        assert (change.rows_before, change.added, change.removed, change.rows_after) == expected
        assert _same(spark, root, version)
    assert parts.sync_copy(_version(spark, b), root, "code", 4).parts == ()


def test_unchanged_parts_are_neither_read_nor_written(spark, scratch_dir):
    root = f"{scratch_dir}/copy"
    rows = [(f"h{i}", "n", "T") for i in range(200)]
    parts.sync_copy(_version(spark, *rows), root, "code", 16)
    first = set(parts.read_copy(spark, root, _version(spark).schema).inputFiles())
    edited = _version(spark, ("h0", "other", "T"), *rows[1:])
    change = parts.sync_copy(edited, root, "code", 16)
    second = set(parts.read_copy(spark, root, edited.schema).inputFiles())
    assert (change.added, change.removed, len(change.parts)) == (1, 1, 1)
    assert {file.split("/")[-2] for file in first - second} == {f"part={change.parts[0]}"}
    assert len(second - first) == len(first - second) == 1 and _same(spark, root, edited)


def test_a_run_that_dies_before_its_list_changes_nothing(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/copy"
    old, new = _version(spark, ("a", "x", None), ("b", "y", None)), _version(spark, ("a", "z", None))
    parts.sync_copy(old, root, "code", 4)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(parts, "_difference", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            parts.sync_copy(new, root, "code", 4)
    assert _same(spark, root, old)
    change = parts.sync_copy(new, root, "code", 4)
    assert (change.rows_before, change.added, change.removed) == (2, 1, 2) and _same(spark, root, new)
