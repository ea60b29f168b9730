"""Comparing whole-table snapshots of the holder registry.

A snapshot table holds every version's rows with a ``snapshot_path`` column;
path order is version order.  Rows compare by position over the data
columns, NULL equal to NULL (set operations and grouping treat NULLs as
equal).  Every operator is a set operation or an aggregate: no driver
loops, no pairwise comparison of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sahmflow.functions.text import strip_ascii_whitespace
from sahmflow.schemas import SNAPSHOT_COLUMNS

PATH = "snapshot_path"
# Tasks over which the trades of one account are dealt, at least.
PARTY_SLOTS = 8


def clean_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every ASCII whitespace character removed from each data column (all
    become text); other columns are kept as they are."""
    columns = list(columns or [c for c in df.columns if c != PATH])
    return df.select(*[strip_ascii_whitespace(c).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def version_paths(snapshots: DataFrame) -> DataFrame:
    """Distinct versions with their position ``version`` (1 = oldest) and the
    path of the version before.

    The version list is one row per snapshot file, so its ordered window is
    small whatever the row count."""
    w = Window.orderBy(PATH)
    return (snapshots.select(PATH).distinct()
            .select(PATH, F.row_number().over(w).alias("version"),
                    F.lag(PATH).over(w).alias("previous_path")))


def endpoint_paths(snapshots: DataFrame) -> tuple[str | None, str | None]:
    """First and last version paths.  One aggregated row reaches the driver,
    so the versions can then be selected with literal filters that prune the
    scan."""
    row = snapshots.agg(F.min(PATH).alias("first"), F.max(PATH).alias("last")).first()
    return (row["first"], row["last"]) if row else (None, None)


def version_rows(snapshots: DataFrame, path: str, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Rows of one version, data columns only."""
    return snapshots.filter(F.col(PATH) == F.lit(path)).select(*columns)


def added_or_changed(new: DataFrame, old: DataFrame) -> DataFrame:
    """Distinct rows of ``new`` equal to no row of ``old`` (EXCEPT DISTINCT,
    NULL equal to NULL).  Deletions are not reported."""
    return new.subtract(old)


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in exactly one of ``a`` and ``b``.

    One tagged aggregate (a single shuffle) instead of union, intersect and
    except."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(
        b.select(*cols, F.lit(2).alias("_side")))
    return (tagged.groupBy(*cols).agg(F.min("_side").alias("lo"), F.max("_side").alias("hi"))
            .filter(F.col("lo") == F.col("hi")).select(*cols))


def version_counts(snapshots: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Per version: all rows, and distinct rows over the data columns.

    Two aggregates: rows are first grouped by (version, row value) with a
    count, then per version.  A version with heavy repeats is combined
    map-side."""
    per_row = snapshots.groupBy(PATH, *columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(PATH)
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows")))


def consecutive_diffs(snapshots: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """For every version but the first, its distinct rows absent from the
    version just before.

    Each distinct (row value, version) is placed by ``lag(version)`` over
    the versions holding that same row value; a row is new in version ``v``
    when the row value was not in ``v - 1``.  Partitions hold one row value's
    versions, so their size is bounded by the number of versions."""
    versions = version_paths(snapshots)
    present = snapshots.select(PATH, *columns).distinct().join(versions, PATH, "inner")
    w = Window.partitionBy(*columns).orderBy("version")
    marked = present.withColumn("_before", F.lag("version").over(w))
    return (marked.filter((F.col("version") > 1)
                          & (F.col("_before").isNull() | (F.col("_before") != F.col("version") - 1)))
            .select(PATH, "previous_path", *columns))


def row_history(snapshots: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """From when until when each distinct row was valid: one row for every
    unbroken run of versions that hold it.

    ``valid_from`` is the run's first version and ``valid_to`` the first one
    after it, NULL while the last version still holds the row.  Version ``p``
    is rebuilt by ``valid_from <= p AND (valid_to IS NULL OR valid_to > p)``.
    Windows hold one row value's versions, as in ``consecutive_diffs``."""
    versions = version_paths(snapshots)
    following = versions.select(F.col("previous_path").alias(PATH), F.col(PATH).alias("next_path"))
    numbered = versions.join(following, PATH, "left").select(PATH, "version", "next_path")
    present = snapshots.select(PATH, *columns).distinct().join(numbered, PATH)
    w = Window.partitionBy(*columns).orderBy("version")
    before, after = F.lag("version").over(w), F.lead("version").over(w)
    ends = (present.withColumn("_starts", before.isNull() | (before != F.col("version") - 1))
            .withColumn("_ends", after.isNull() | (after != F.col("version") + 1))
            .filter("_starts OR _ends"))
    # The end of a run is its start, or the next row of the same value.
    last = F.when(F.col("_ends"), F.col("next_path")).otherwise(F.lead("next_path").over(w))
    return (ends.withColumn("valid_to", last).filter("_starts")
            .select(*columns, F.col(PATH).alias("valid_from"), "valid_to"))


def first_row_per_code(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key the first row by ``order``, text in code-point order and
    NULLs last: keys and the columns of ``order``.  Partial aggregates only."""
    ranked = F.struct(*[column for name in order for column in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    first = rows.groupBy(*keys).agg(F.min(ranked).alias("_first"))
    return first.select(*keys, *[F.col("_first")[name].alias(name) for name in order])


def details_on_day(trades: DataFrame, snapshots: DataFrame, parties: dict[str, str],
                   details: dict[str, str], days: DataFrame | None = None) -> DataFrame:
    """Adds to every trade what the registry said about its parties on its day.

    ``snapshot_day`` is the day of the latest version on or before the trade's
    ``day``, NULL if there is none.  ``parties`` maps code columns of the trades
    to prefixes, ``details`` registry columns to names: ``buyer`` and ``CICITY``
    may give ``buyer_city``.  Details are NULL where that version lacks the code;
    others are not consulted.  No trade is lost or repeated.

    ``days`` may list the trades' days (column ``day``), if that is cheaper than
    finding them in the trades.  Trades meet the registry on version and code.  An account with a large share
    of them is split over tasks by Spark's handling of skewed joins, as the
    registry has one row for it in each version."""
    dated = snapshots.withColumn("snapshot_day", path_day(PATH))
    # Should two versions have one day, the later path counts.
    newest = dated.groupBy("snapshot_day").agg(F.max(PATH).alias(PATH))
    registry = first_row_per_code(dated.join(newest, ["snapshot_day", PATH], "left_semi"),
                                  ["snapshot_day", "CICODE"], list(details))
    current = as_of(trades if days is None else days, "day", newest, "snapshot_day", "snapshot_day")
    out = trades.join(F.broadcast(current), "day", "left")  # one row per day of the calendar
    out = out.withColumn("_slot", F.pmod(F.xxhash64(*trades.columns), F.lit(PARTY_SLOTS)))
    registry = registry.withColumn("_slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTY_SLOTS - 1).cast("long"))))
    for party, prefix in parties.items():
        named = registry.select("snapshot_day", "_slot", F.col("CICODE").alias(party),
                                *[F.col(name).alias(f"{prefix}_{short}") for name, short in details.items()])
        out = out.join(named, ["snapshot_day", party, "_slot"], "left")
    return out.drop("_slot")


def keyed_anti_diff(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key equals no key of ``old`` (NULL-safe);
    repeated rows stay repeated."""
    old_keys = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_old_{k}"))
        cond = c if cond is None else cond & c
    return new.join(old_keys, cond, "left_anti")


def path_day(path_col) -> Column:
    """The ``yyyyMMdd`` day written just before ``.csv`` at the end of a path,
    or NULL."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    digits = F.regexp_extract(c, r"([0-9]{8})\.csv$", 1)
    return F.when(digits != "", digits.cast("int"))


def as_of(requests: DataFrame, request_col: str, points: DataFrame, point_col: str,
          out_col: str) -> DataFrame:
    """Backward as-of lookup: for each distinct request value, the largest
    point value at or before it, NULL when none is that early.

    Both sides are reduced to distinct day keys (bounded by the calendar), then
    merged in one ordered pass: points sort before requests on the same day
    and ``last(ignorenulls)`` carries the latest point forward."""
    req = requests.select(F.col(request_col).alias("_day")).distinct().filter(F.col("_day").isNotNull())
    pts = points.select(F.col(point_col).alias("_day")).distinct().filter(F.col("_day").isNotNull())
    merged = (pts.select("_day", F.col("_day").alias("_point"), F.lit(0).alias("_kind"))
              .unionByName(req.select("_day", F.lit(None).cast(pts.schema["_day"].dataType).alias("_point"),
                                      F.lit(1).alias("_kind"))))
    w = (Window.orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (merged.withColumn("_found", F.last("_point", ignorenulls=True).over(w))
            .filter(F.col("_kind") == 1)
            .select(F.col("_day").alias(request_col), F.col("_found").alias(out_col)))
