"""sahmflow: stock-trade analytics on Spark.

Loads daily execution files into minute trades and per-side ledgers (and
repairs days whose late files a load skipped), scores each stockholder by
matching sells to earlier buys, ranks holders on closed positions, reports
weekly symbol activity, compares registry snapshots, and adds Jalali
calendar fields.
Every job is a DataFrame plan; nothing runs in driver loops.
"""

__version__ = "0.1.0"
