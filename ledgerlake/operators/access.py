"""Row-level security and column masking based on the current user.

Grants are rows of `principal`, `role_name` and `state`. The wildcard state `*` matches all rows.
The caller is SQL's `current_user()`, and grants are re-evaluated on every query.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.masking import mask_sql
from ledgerlake.functions.text import quoted

# A row is visible if its scopes overlap the caller's granted scopes. The first expression
# aggregates the caller's grants. The row filter and its audit share both expressions.
_GRANTED_SCOPES_SQL = (
    "if(any(trim(state) = '*'), array('*'), collect_set(upper(trim(state))))"
)
_ROW_SCOPES_SQL = "array_union(array('*'), array(upper(trim({state}))))"

# Aggregates the caller's grants into a masking level. The first matching role takes precedence.
MASK_RULE = """
    CASE WHEN any(role_name = 'compliance') THEN 'clear'
        WHEN any(role_name = 'support') THEN 'partial'
        WHEN any(role_name = 'analyst') THEN 'hash'
        ELSE 'hidden' END
"""


def caller_grants_sql(aggregate: str, grants_table: str) -> str:
    """Build a scalar subquery that aggregates the current user's rows in `grants_table`."""
    return f"(SELECT {aggregate} FROM {grants_table} WHERE principal = current_user())"


@dataclass(frozen=True)
class AccessPolicy:
    """What callers get of a table under the `grants` of a table such as `silver.grants`.

    With a `state_column`, they get only the rows of their granted states. `masks` names the
    sensitive columns and the kind of partial mask for each. Stored values are never altered.
    """

    grants: str
    state_column: str | None = None
    masks: Mapping[str, str] = field(default_factory=dict)

    def check(self, columns: Sequence[str]) -> None:
        """Raise `ValueError` if the policy references an unknown column or mask type."""
        unknown = {self.state_column, *self.masks} - {None, *columns}
        unknown |= set(self.masks.values()) - mask_sql("value").keys()
        if unknown:
            raise ValueError(
                f"the policy names unknown columns or masks: {sorted(unknown)}"
            )

    def guarded(self, query: str, columns: Sequence[str], grants_table: str) -> str:
        """Return SQL that applies this policy to `query`. `grants_table` is a catalog name."""

        def column_sql(column: str) -> str:
            if column not in self.masks:
                return quoted(column)
            unmasked = f"string({quoted(column)})"
            return f"""
                CASE {caller_grants_sql(MASK_RULE, grants_table)} WHEN 'clear' THEN {unmasked}
                    WHEN 'partial' THEN {mask_sql(unmasked)[self.masks[column]]}
                    WHEN 'hash' THEN sha2({unmasked}, 256) END AS {quoted(column)}
            """

        row_filter = "true"
        if self.state_column:
            scopes = _ROW_SCOPES_SQL.format(state=quoted(self.state_column))
            row_filter = f"arrays_overlap({caller_grants_sql(_GRANTED_SCOPES_SQL, grants_table)}, {scopes})"
        return f"SELECT {', '.join(map(column_sql, columns))} FROM ({query}) WHERE {row_filter}"


@contextmanager
def acting_as(spark: SparkSession, principal: str) -> Iterator[None]:
    """Impersonate `principal` for queries that this thread runs to completion inside the block.

    A SQL gateway does the same for the authenticated user. Here it lets the owner of the
    underlying files run access audits.
    """
    user_context = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.CurrentUserContext"
    ).CURRENT_USER()
    previous_user = user_context.get()
    user_context.set(principal)
    try:
        yield
    finally:
        user_context.set(previous_user)


def visible_totals(state_totals: DataFrame, grants: DataFrame) -> DataFrame:
    """Sum additive metrics per principal over the states that their row filter allows.

    `state_totals` has a `state` column and the metrics. Joining pre-aggregated totals instead of
    the underlying rows makes auditing all principals cost about as much as a single scan.
    """
    sums = [F.sum(name).alias(name) for name in state_totals.columns if name != "state"]
    scoped_totals = state_totals.withColumn(
        "scope", F.explode(F.expr(_ROW_SCOPES_SQL.format(state="state")))
    )
    granted_scopes = grants.groupBy("principal").agg(
        F.explode_outer(F.expr(_GRANTED_SCOPES_SQL)).alias("scope")
    )
    granted_totals = granted_scopes.join(
        scoped_totals.groupBy("scope").agg(*sums), "scope", "left"
    )
    return granted_totals.groupBy("principal").agg(*sums)
