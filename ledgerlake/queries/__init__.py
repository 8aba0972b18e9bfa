"""Ready-made queries. Each takes a session and the folder that holds the raw data sets as Parquet.

Queries that store tables put them in a new folder under `spark.checkpoint.dir`. To keep tables in
a lasting place, call the functions of `ledgerlake.plans` with your own `Warehouse` or `Table`.
"""

from datetime import date, datetime, timezone

# Default as-of date for calculating ages and idle times.
REPORTING_DATE = date(2026, 5, 1)

# Start of the reporting year, used as the cutoff between archived and current rows.
YEAR_START = datetime(2026, 1, 1, tzinfo=timezone.utc)
