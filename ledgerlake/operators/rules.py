"""Data quality rules that warn, drop the row or fail on a violation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import null_as_false
from ledgerlake.operators.joins import all_of

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. A null result counts as a violation."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self):
        if self.action not in (WARN, DROP, FAIL):
            raise ValueError(f"rule {self.name} has the unknown action {self.action!r}")

    def passes(self) -> Column:
        return null_as_false(F.expr(self.condition))


def expect_all(conditions: Mapping[str, str], action: str = WARN) -> list[Rule]:
    """Create one rule per named condition, all with the same action."""
    return [Rule(name, condition, action) for name, condition in conditions.items()]


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate matching rows that pass every drop rule."""
    return all_of(rule.passes() for rule in rules if rule.action == DROP)


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Build a violation count per rule, aliased to its name. Each rule is checked on all rows."""
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names):
        raise ValueError(f"rule names must be unique: {names}")
    return [F.count_if(~rule.passes()).alias(rule.name) for rule in rules]


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per violated rule, with that rule's `rule_name` and `action`."""
    violation_exprs = [
        F.when(~rule.passes(), F.struct(F.lit(rule.name), F.lit(rule.action)))
        for rule in rules
    ]
    invalid_df = df.filter(~all_of(rule.passes() for rule in rules))
    violations = F.inline(F.array_compact(F.array(*violation_exprs))).alias(
        "rule_name", "action"
    )
    return invalid_df.select("*", violations)
