"""Append rows with data quality validation. Rule counts are committed together with the rows."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.operators.rules import FAIL, Rule, passes_drop_rules, violation_counts
from ledgerlake.tables.table import Table

_RULE_COUNTS_PROPERTY = "rule_counts"


class RuleCount(NamedTuple):
    """Passed and failed row counts for one rule."""

    rule_name: str
    action: str
    passed_rows: int
    failed_rows: int


class RuleViolation(RuntimeError):
    """Raised when a batch violates a fail rule. Uncommitted rows stay in the `quarantine` folder."""

    def __init__(self, counts: Sequence[RuleCount], quarantine: str):
        violations = [
            count for count in counts if count.action == FAIL and count.failed_rows
        ]
        details = ", ".join(
            f"{count.rule_name} ({count.failed_rows} rows)" for count in violations
        )
        super().__init__(f"update refused by {details}; its rows are in {quarantine}")
        self.counts = counts
        self.quarantine = quarantine


def rule_counts(table: Table) -> list[RuleCount]:
    """Return passed and failed row counts for each rule, across all committed batches."""
    return [RuleCount(*count) for count in table.property(_RULE_COUNTS_PROPERTY, [])]


def _sum_rule_counts(
    previous_counts: Sequence[RuleCount], batch_counts: Sequence[RuleCount]
) -> list[RuleCount]:
    totals = {count.rule_name: count for count in previous_counts}
    for count in batch_counts:
        previous = totals.get(
            count.rule_name, count._replace(passed_rows=0, failed_rows=0)
        )
        totals[count.rule_name] = count._replace(
            passed_rows=previous.passed_rows + count.passed_rows,
            failed_rows=previous.failed_rows + count.failed_rows,
        )
    return list(totals.values())


def append_validated(
    table: Table,
    df: DataFrame,
    rules: Sequence[Rule],
    properties: Mapping[str, Any] | None = None,
) -> list[RuleCount]:
    """Append rows that pass all drop rules, or reject the batch if any row violates a fail rule.

    Counts are collected during the write, so the input is read once. Returns this batch's counts.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, F.count(F.lit(1)).alias("_rows"), *violation_counts(rules)
    )
    segment = table.stage(observed_df.filter(passes_drop_rules(rules)))
    metrics = observation.get
    counts = [
        RuleCount(
            rule.name,
            rule.action,
            metrics["_rows"] - metrics[rule.name],
            metrics[rule.name],
        )
        for rule in rules
    ]
    if any(count.action == FAIL and count.failed_rows for count in counts):
        raise RuleViolation(counts, f"{table.data.path}/{segment.folder}")
    table.append_segment(
        segment,
        lambda: {
            **(properties or {}),
            _RULE_COUNTS_PROPERTY: _sum_rule_counts(rule_counts(table), counts),
        },
    )
    return counts
