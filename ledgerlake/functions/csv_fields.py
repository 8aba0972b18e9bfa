"""Line-level CSV parsing for uploads whose headers differ between files.

Spark's CSV reader applies one header to a whole folder and silently repairs malformed quoting.
These expressions look up fields by name in each line's own header and flag malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.times import parse_timestamp

# A quoted or unquoted field plus comma. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'

_NUMBER_PATTERNS = {"bigint": r"\A-?[0-9]+\z", "double": r"\A-?[0-9]+(\.[0-9]+)?\z"}


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quoted field is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        F.array_join(fields, ",") == line, F.transform(fields, _unquote)
    )


def field_named(
    name: Column | str, header: str = "header", fields: str = "fields"
) -> Column:
    """Return the field for the first header entry equal to `name`, or null if missing or empty."""
    index = (F.array_position(header, name) - 1).cast("int")
    return F.nullif(F.get(fields, index), F.lit(""))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as `bigint`, `double`, `timestamp` or `string`; invalid values become null."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return parse_timestamp(text)
    if data_type not in _NUMBER_PATTERNS:
        raise ValueError(f"CSV uploads cannot be read as {data_type}")
    return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
