"""Table statistics, health reports and automated maintenance."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.profile import estimated_profile, exact_profile
from ledgerlake.session import create_report_df
from ledgerlake.steps import run_isolated
from ledgerlake.tables import layout
from ledgerlake.tables.history import ROW_CHANGE_METRICS, SAFE_RETENTION, purge
from ledgerlake.tables.table import Table
from ledgerlake.tables.versions import RESTORE, TableError

logger = logging.getLogger(__name__)

_STATISTICS_PROPERTY = "statistics"

RECENT_COMMITS = 5

_HEALTH_SCHEMA = """
    table_name string, row_count bigint, history_depth int, last_load_ids bigint,
    file_count bigint, size_bytes bigint, needs_compaction boolean, recent_commits array<string>
"""

_MAINTENANCE_SCHEMA = """
    table_name string, action string, performed boolean, reason string,
    files_before bigint, files_after bigint, row_count bigint
"""


def analyze(
    table: Table, columns: Sequence[str] | None = None, exact: bool = False
) -> None:
    """Profile the given columns (all by default) and commit the statistics as a table property."""
    base = table.version()
    profiler = exact_profile if exact else estimated_profile
    profile = profiler(table.read(base.number), columns or base.schema.names)
    stats = {
        "version": base.number,
        "columns": profile.schema.toDDL(),
        "rows": profile.collect(),
    }
    table.commit("ANALYZE", base, properties={_STATISTICS_PROPERTY: stats})


def read_statistics(table: Table) -> DataFrame:
    """Return the statistics from the last `analyze`, one row per column."""
    stats = table.property(_STATISTICS_PROPERTY)
    if stats is None:
        raise TableError(f"{table.path} has not been analyzed")
    return create_report_df(table.spark, stats["rows"], stats["columns"])


def _get_health_metrics(table: Table) -> tuple:
    snapshot = table.current()
    if snapshot is None:
        return 0, 0, 0, 0, 0, False, []
    recent_commits = [
        f"{version.number} {version.operation} {version.committed_at.isoformat()}"
        for version in table.versions(snapshot.number - RECENT_COMMITS + 1)
    ]
    logger.info("latest commits of %s: %s", table.path, "; ".join(recent_commits))
    return (
        snapshot.rows,
        snapshot.number + 1,
        snapshot.metrics.get("batch_keys", 0),
        snapshot.file_count,
        snapshot.size_bytes,
        layout.needs_compaction(snapshot.file_count, snapshot.size_bytes),
        recent_commits,
    )


def build_health_report(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Report each table's row count, file count, size and recent commits, using only its log."""
    rows = [(name, *_get_health_metrics(table)) for name, table in tables.items()]
    return create_report_df(spark, rows, _HEALTH_SCHEMA)


@dataclass(frozen=True)
class MaintenancePolicy:
    """Maintenance thresholds. Shares are fractions of the table's current size or row count."""

    target_file_bytes: int = layout.TARGET_FILE_BYTES
    unclustered_share: float = 0.1
    changed_share: float = 0.1
    retention: timedelta = SAFE_RETENTION


def _recluster(table: Table, policy: MaintenancePolicy) -> tuple[bool, str]:
    snapshot = table.version()
    unclustered_bytes = sum(
        size.size_bytes for size in layout.get_unclustered_folders(snapshot).values()
    )
    is_due = unclustered_bytes > policy.unclustered_share * snapshot.size_bytes
    if is_due:
        layout.cluster(
            table, max(1, round(unclustered_bytes / policy.target_file_bytes))
        )
    return (
        is_due,
        f"{unclustered_bytes / max(snapshot.size_bytes, 1):.0%} of the bytes await clustering",
    )


def _compact(table: Table, policy: MaintenancePolicy) -> tuple[bool, str]:
    snapshot = table.version()
    is_due = layout.needs_compaction(
        snapshot.file_count, snapshot.size_bytes, policy.target_file_bytes
    )
    if is_due:
        layout.compact(table, policy.target_file_bytes)
    return is_due, (
        "files average under half the target size" if is_due else "files are compact"
    )


def _analyze(table: Table, policy: MaintenancePolicy) -> tuple[bool, str]:
    stats = table.property(_STATISTICS_PROPERTY)
    is_due, reason = True, "there are no statistics"
    if stats:
        changed_rows = sum(
            (
                version.rows
                if version.operation == RESTORE
                else sum(
                    version.metrics.get(metric, 0) for metric in ROW_CHANGE_METRICS
                )
            )
            for version in table.versions(stats["version"] + 1)
        )
        is_due = changed_rows > policy.changed_share * table.version().rows
        reason = f"{changed_rows} rows changed since the last statistics"
    if is_due:
        analyze(table)
    return is_due, reason


def _purge(table: Table, policy: MaintenancePolicy, now: datetime) -> tuple[bool, str]:
    result = purge(table, now, policy.retention, dry_run=False)
    return bool(result.versions), str(result)


def maintain(
    spark: SparkSession,
    tables: Mapping[str, Table],
    now: datetime,
    policy: MaintenancePolicy = MaintenancePolicy(),
) -> DataFrame:
    """Recluster, compact, analyze and purge each table as needed, based on its log.

    Returns every decision with its reason. The job is idempotent: a second run is a no-op.
    """
    actions = {
        "recluster": _recluster,
        "compact": _compact,
        "analyze": _analyze,
        "purge": partial(_purge, now=now),
    }

    def maintain_table(name: str) -> list[tuple]:
        decisions = []
        for action, run_if_due in actions.items():
            before = tables[name].version()
            performed, reason = run_if_due(tables[name], policy)
            after = tables[name].version()
            counts = (before.file_count, after.file_count, after.rows)
            decisions.append((name, action, performed, reason, *counts))
        return decisions

    results = run_isolated(
        spark, {name: partial(maintain_table, name) for name in tables}
    )
    return create_report_df(
        spark, [row for rows in results.values() for row in rows], _MAINTENANCE_SCHEMA
    )
