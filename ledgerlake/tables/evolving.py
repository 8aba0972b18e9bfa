"""Schema evolution for tables that add a string column for each new source field."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.search import constant_array
from ledgerlake.functions.text import quoted
from ledgerlake.functions.times import PROCESSED_AT, stamped
from ledgerlake.tables.table import Table
from ledgerlake.tables.versions import Version

_COLUMN_MAPPING_PROPERTY = "evolving.columns"

# Maximum number of columns added to a table. Overflow fields are stored in the `OTHER_FIELDS` map.
MAX_COLUMNS = 2000
OTHER_FIELDS = "other_fields"


@dataclass(frozen=True)
class DynamicFields:
    """The array column of a record's field `names`, and a `value_of` accessor for their values.

    `announced_by` is an optional smaller DataFrame containing all the names, such as file headers.
    """

    names: str
    value_of: Callable[[Column | str], Column]
    announced_by: DataFrame | None = None


def _extend_column_mapping(
    current_mapping: Mapping[str, str],
    field_names: Collection[str],
    reserved_cols: Collection[str],
) -> dict[str, str]:
    """Map each field to a column. Spark ignores case in names, so collisions get a numeric suffix."""
    mapping = dict(current_mapping)
    used_names = {
        column.lower() for column in (*reserved_cols, *current_mapping.values())
    }
    for name in sorted(set(field_names) - set(current_mapping)):
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        mapping[name] = next(
            column for column in candidates if column.lower() not in used_names
        )
        used_names.add(mapping[name].lower())
    return mapping


def _select_new_field_names(
    names_df: DataFrame, known_names: Collection[str]
) -> tuple[list[str], bool]:
    """Return the new field names to add as columns, and whether any exceed the column limit.

    If not all fit, names from records with the fewest fields take priority. A record that exceeds
    the limit by itself does not use up capacity for later records.
    """
    capacity = MAX_COLUMNS - len(known_names)
    new_names = F.array_except("names", constant_array(["", *known_names], "string"))
    widths_df = names_df.toDF("names").select(
        F.explode(new_names).alias("name"), F.size("names").alias("of")
    )
    ranked_df = (
        widths_df.groupBy("name")
        .agg(F.min("of").alias("width"))
        .orderBy("width", "name")
    )
    candidates = ranked_df.take(capacity + 1)
    if len(candidates) <= capacity:
        return [row.name for row in candidates], False
    return [row.name for row in candidates if row.width < candidates[-1].width], True


def append_fields(
    table: Table,
    records_df: DataFrame,
    passthrough_cols: Sequence[str],
    fields: DynamicFields,
    properties: Mapping[str, Any],
) -> Version:
    """Append each record's `passthrough_cols` and dynamic fields. No record can block another.

    Rows and new columns are committed together. Existing rows read as null in the new columns
    without being rewritten.
    """
    current_mapping = table.property(_COLUMN_MAPPING_PROPERTY, {})
    names_df = records_df if fields.announced_by is None else fields.announced_by
    new_names, has_overflow = _select_new_field_names(
        names_df.select(fields.names), current_mapping
    )
    mapping = _extend_column_mapping(
        current_mapping, new_names, [*passthrough_cols, PROCESSED_AT, OTHER_FIELDS]
    )
    field_cols = [
        fields.value_of(name).alias(column) for name, column in mapping.items()
    ]
    if has_overflow:
        overflow_names = F.array_except(
            fields.names, constant_array(["", *mapping], "string")
        )
        overflow_values = F.transform(
            overflow_names, lambda name: fields.value_of(name)
        )
        field_cols.append(
            F.map_from_arrays(overflow_names, overflow_values).alias(OTHER_FIELDS)
        )
    output_df = stamped(records_df.select(*passthrough_cols, *field_cols))
    return table.append(output_df, {**properties, _COLUMN_MAPPING_PROPERTY: mapping})


def read_fields(
    table: Table, passthrough_cols: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Read `passthrough_cols` and the named fields (case-sensitive). Unknown fields are null."""
    mapping = table.property(_COLUMN_MAPPING_PROPERTY, {})
    df = table.read()

    def resolve_field(name: str) -> Column:
        if name in mapping:
            return F.col(quoted(mapping[name]))
        return F.col(OTHER_FIELDS)[name] if OTHER_FIELDS in df.columns else F.lit(None)

    return df.select(
        *passthrough_cols,
        *[resolve_field(name).cast("string").alias(name) for name in field_names],
    )
