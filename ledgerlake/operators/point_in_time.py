"""Point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.latest import latest_per_key
from ledgerlake.operators.slices import CARRY, SortKey, slice_skewed_groups


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_cols: Sequence[str],
) -> DataFrame:
    """Enrich each fact with the value columns of its key's latest state as of `time_col`.

    The first of `sequence_cols` is the state's effective time, and the rest break ties. Facts with
    no matching state, a null key or a null time get nulls. Facts and states are unioned into one
    timeline per key and the latest state is forward-filled, which avoids joining each fact to
    every state for its key.
    """
    valid_from_col, *tie_breakers = sequence_cols
    tie_aliases = {f"_tie_{index}": column for index, column in enumerate(tie_breakers)}
    value_cols = [
        column for column in states.columns if column not in (*keys, *sequence_cols)
    ]
    fact_cols = [column for column in facts.columns if column not in keys]
    state_events = states.dropna(subset=[*keys, valid_from_col]).select(
        *keys,
        F.col(valid_from_col).alias("_moment"),
        F.lit(0).alias("_is_fact"),
        *[F.col(column).alias(alias) for alias, column in tie_aliases.items()],
        F.struct(*value_cols).alias("_state"),
    )
    fact_events = facts.select(
        *keys,
        F.col(time_col).alias("_moment"),
        F.lit(1).alias("_is_fact"),
        F.struct(*fact_cols).alias("_fact"),
    )
    # The timeline keeps the last state per key and time; slice statistics can skip that shuffle.
    deduplicated_states = latest_per_key(
        state_events, [*keys, "_moment"], ["_moment", *tie_aliases]
    )
    timeline, outline = (
        events.unionByName(fact_events, allowMissingColumns=True)
        for events in (deduplicated_states, state_events)
    )

    sort_keys = [
        SortKey(column, nulls_first=True) for column in ("_moment", "_is_fact")
    ]
    sliced = slice_skewed_groups(timeline, keys, sort_keys, outline)
    state_position = F.when(F.col("_is_fact") == 0, F.struct("_moment", *tie_aliases))
    with_carry_df = sliced.with_carry(
        F.max_by(F.struct("_state", state_position.alias("position")), state_position),
        lambda summary_col: F.max_by(
            F.col(summary_col)["_state"], F.col(summary_col)["position"]
        ),
    )
    running_window = sliced.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_state = F.coalesce(
        F.last("_state", ignorenulls=True).over(running_window), CARRY
    )
    return (
        with_carry_df.withColumn("_state", filled_state)
        .filter(F.col("_is_fact") == 1)
        .select(*keys, "_fact.*", "_state.*")
        .select(*facts.columns, *value_cols)
    )
