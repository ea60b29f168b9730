"""A stored copy of a table that follows the table's versions part by part.

Rows are dealt to parts by a hash of their key, and each part has a stored
digest of its rows. To take over a new version, only its digests are computed in
full: parts whose digest is unchanged are neither read nor written.

Row files are never changed. Each run writes the changed parts to a folder of its
own and then a list of all parts, in a single file, that says where the rows of
each part are. A run that dies before it writes its list leaves the copy as it
was. Earlier states stay readable until their folders are removed by whoever
keeps the store. Only one run at a time may change a copy.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sahmflow.functions.ids import bucket_of
from sahmflow.sources.tables import read_if_stored

_LIST = "run int, part int, n_rows long, first decimal(38,0), second decimal(38,0), folder string"


@dataclass(frozen=True)
class Change:
    """What one run did to a copy: counts of rows, and the parts it wrote."""
    rows_before: int
    added: int
    removed: int
    rows_after: int
    parts: tuple[int, ...]


def _digest(columns: list[str], seed: int) -> Column:
    """Sum of the rows' hashes: the same in any order, changed by any repeated row.
    A hash skips NULLs, so where they are is hashed as well."""
    nulls = [F.col(name).isNull() for name in columns]
    return F.sum(F.xxhash64(F.lit(seed), *columns, *nulls).cast("decimal(38,0)"))


def _parts(spark: SparkSession, root: str) -> list[Row]:
    """The latest list: one row for each part, so its size is that of the part count."""
    lists = read_if_stored(spark, f"{root}/lists")
    if lists is None:
        return []
    last = lists.agg(F.max("run")).first()[0]
    return lists.where(F.col("run") == last).select(*[item.split()[0] for item in _LIST.split(", ")]).collect()


def _rows_of(spark: SparkSession, root: str, parts: list[Row], schema) -> DataFrame:
    """The stored rows of some parts, read from the folders of these parts alone."""
    folders = [f"{root}/rows/{part['folder']}/part={part['part']}" for part in parts if part["n_rows"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_copy(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows of a copy as the last complete run left it."""
    root = root.rstrip("/")
    return _rows_of(spark, root, _parts(spark, root), schema)


def sync_copy(version: DataFrame, root: str, key: str, n_parts: int = 256) -> Change:
    """Makes the copy under ``root`` hold exactly the rows of ``version``.

    Rows are equal if all their columns are, NULL equal to NULL; repeated rows
    count as often as they occur. ``added`` are the version's rows that the copy
    lacked, ``removed`` those of the copy that the version lacks. ``n_parts``
    is fixed when a copy is first made: with more parts a small change touches a
    smaller share of the rows, but files are smaller."""
    spark, root, columns = version.sparkSession, root.rstrip("/"), version.columns
    before = {part["part"]: part for part in _parts(spark, root)}
    n_parts = len(before) or n_parts
    dealt = version.withColumn("part", bucket_of(key, n_parts))
    digests = {row["part"]: row for row in dealt.groupBy("part").agg(
        F.count("*").alias("n_rows"), _digest(columns, 1).alias("first"), _digest(columns, 2).alias("second")).collect()}
    none = Row(n_rows=0, first=Decimal(0), second=Decimal(0))

    def content(parts: dict[int, Row], part: int) -> tuple:
        found = parts.get(part, none)
        return found["n_rows"], found["first"], found["second"]

    changed = [part for part in range(n_parts) if content(before, part) != content(digests, part)]
    total = sum(row["n_rows"] for row in before.values())
    if before and not changed:
        return Change(total, 0, 0, total, ())
    folder = uuid.uuid4().hex[:12]
    # Large parts are split over tasks, small ones share a task.
    (dealt.where(F.col("part").isin(changed)).hint("rebalance", F.col("part"))
     .write.partitionBy("part").parquet(f"{root}/rows/{folder}"))
    run = max((row["run"] for row in before.values()), default=0) + 1
    kept = {part: row["folder"] for part, row in before.items() if part not in set(changed)}
    after = [Row(run, part, *content(digests, part), kept.get(part, folder)) for part in range(n_parts)]
    added, removed = _difference(_rows_of(spark, root, [before[part] for part in changed if part in before], version.schema),
                                 _rows_of(spark, root, [Row(part=part, folder=folder, n_rows=content(digests, part)[0])
                                                        for part in changed], version.schema))
    spark.createDataFrame(after, _LIST).coalesce(1).write.mode("append").parquet(f"{root}/lists")
    return Change(total, added, removed, sum(row["n_rows"] for row in digests.values()), tuple(changed))


def _difference(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows that only the new side has and rows that only the old side has, repeated rows counted."""
    sides = new.withColumn("_n", F.lit(1)).union(old.withColumn("_n", F.lit(-1)))
    more = F.col("_more")
    found = sides.groupBy(*new.columns).agg(F.sum("_n").alias("_more")).agg(
        F.coalesce(F.sum(F.greatest(more, F.lit(0))), F.lit(0)),
        F.coalesce(F.sum(F.greatest(-more, F.lit(0))), F.lit(0))).first()
    return found[0], found[1]
