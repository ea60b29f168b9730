"""Trade documents made from daily executions and the holder registry.

The documents are what the age and closed-position jobs read: one for each
execution, with stand-ins for symbol and holder codes, the original codes beside
them, and the birth days of both parties as the registry had them on the day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.operators import snapshots
from sahmflow.sources import documents
from sahmflow.sources.tables import new_work_folder, read_table

DOCUMENT_COLUMNS = [
    "_id", "TECENT", "TEYY", "TEMM", "TEDD", "TEHH", "TEMN", "TESS", "TESYMB", "TESYMB_Original", "TEBAC", "TEBAC_Original",
    "TESAC", "TESAC_Original", "TESHRS", "TEPRCE", "TOTAL_PRICE", "TECNCL", "FILE_DATE", "j0_CICDAT", "j0_CIBORN", "j1_CICDAT", "j1_CIBORN",
]
#: Registry columns in the order that decides between rows of one code.
_DETAILS = {"CINAME": "name", "CIBORN": "CIBORN", "CICITY": "city", "CIBRKR": "broker"}


def stand_in(code: str, secret: str) -> Column:
    """Text that stands for a code: always the same for it, and no other code's.
    Who doesn't know the secret can't find the code by hashing guesses."""
    return F.substring(F.sha2(F.concat(F.lit(f"{len(secret)}:{secret}"), F.col(code)), 256), 1, 32)


def build_trade_documents_job(executions: DataFrame, registry: DataFrame, secret: str, fmt: str, target: dict[str, str],
                              rejected_path: str) -> DataFrame:
    """Saves a document for every execution to the collection that ``target`` names.

    Executions without hour, shares or the day of their file can't become
    documents; they are written as they are to ``rejected_path``. A collection in
    files is replaced as a whole, one in a database gets new documents. Returns the
    documents as saved."""
    spark = executions.sparkSession
    name = F.col("source_file")
    dated = executions.withColumn("day", F.when(name.rlike("^[0-9]{8}"), F.substring(name, 1, 8).cast("int")))
    complete = F.col("TEHH").isNotNull() & F.col("TESHRS").isNotNull() & F.col("day").isNotNull()
    dated.filter(~complete).select(executions.columns).write.mode("overwrite").parquet(rejected_path)
    # Numbered at the scan, so equal executions differ, and a task that runs again gives the same ids.
    place = F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0")
    numbered = dated.withColumn("_id", F.concat(F.lit(uuid.uuid4().hex[:8]), place)).filter(complete)
    known = snapshots.details_on_day(numbered, registry, {"TESAC": "j0", "TEBAC": "j1"}, _DETAILS, dated.select("day"))
    codes = ["TESYMB", "TEBAC", "TESAC"]
    made = known.withColumns({f"{code}_Original": F.col(code) for code in codes}).withColumns({
        **{code: stand_in(code, secret) for code in codes},
        "TESS": F.lit(0), "TOTAL_PRICE": F.col("TESHRS") * F.col("TEPRCE"), "FILE_DATE": F.col("day"),
        "j0_CICDAT": F.col("day").cast("string"), "j1_CICDAT": F.col("day").cast("string")}).select(DOCUMENT_COLUMNS)
    documents.write_documents(made, fmt, target, mode="overwrite" if "path" in target else "append")
    return documents.read_documents(spark, fmt, target, made.schema if "path" in target else None)


def build_trade_documents(spark: SparkSession, data_dir: str, secret: str = "choose your own") -> DataFrame:
    """Trade documents of all stored executions, saved to a collection in files."""
    return build_trade_documents_job(
        read_table(spark, data_dir, "trade_executions"), read_table(spark, data_dir, "registry_snapshots"), secret, "parquet",
        {"path": new_work_folder(spark, "trade_documents")}, new_work_folder(spark, "rejected_executions"))


#: All columns but ``_id`` and the stand-ins, which depend on the run and the secret.
TRADE_DOCUMENTS_SQL = """
WITH r AS (SELECT CICODE, CIBORN, CAST(regexp_extract(snapshot_path, '([0-9]{8})[.]csv$', 1) AS INTEGER) AS version_day
           FROM registry_snapshots
           QUALIFY row_number() OVER (PARTITION BY snapshot_path, CICODE ORDER BY CINAME NULLS LAST,
                   CIBORN NULLS LAST, CICITY NULLS LAST, CIBRKR NULLS LAST) = 1),
e AS (SELECT *, CASE WHEN regexp_matches(source_file, '^[0-9]{8}') THEN CAST(source_file[1:8] AS INTEGER) END AS FILE_DATE
      FROM trade_executions WHERE TEHH IS NOT NULL AND TESHRS IS NOT NULL),
d AS (SELECT *, (SELECT max(version_day) FROM r WHERE version_day <= FILE_DATE) AS version_day FROM e WHERE FILE_DATE IS NOT NULL)
SELECT TECENT, TEYY, TEMM, TEDD, TEHH, TEMN, 0 AS TESS, TESYMB AS TESYMB_Original, TEBAC AS TEBAC_Original,
       TESAC AS TESAC_Original, TESHRS, TEPRCE, TESHRS * TEPRCE AS TOTAL_PRICE, TECNCL, FILE_DATE,
       CAST(FILE_DATE AS VARCHAR) AS j0_CICDAT, s.CIBORN AS j0_CIBORN, CAST(FILE_DATE AS VARCHAR) AS j1_CICDAT, b.CIBORN AS j1_CIBORN
FROM d LEFT JOIN r s ON s.CICODE = TESAC AND s.version_day = d.version_day
       LEFT JOIN r b ON b.CICODE = TEBAC AND b.version_day = d.version_day
"""
