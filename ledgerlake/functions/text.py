"""String normalization. Trimming removes only spaces, not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def upper_trimmed(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def lower_trimmed(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def upper_or_unknown(text: Column | str) -> Column:
    """Trim and uppercase a string, replacing null and blank values with `UNKNOWN`."""
    return F.when(is_blank(text), UNKNOWN).otherwise(upper_trimmed(text))


def email_domain(email: Column | str) -> Column:
    """Return the text after the first `@`, up to any second `@`, or null if there is no `@`."""
    return F.get(F.split(email, "@"), 1)


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return F.coalesce(condition, F.lit(False))


def safe_folder_name(value: Column | str) -> Column:
    """Build a filesystem-safe name from a readable slug plus an MD5 suffix for uniqueness."""
    slug = F.substring(F.regexp_replace(value, "[^A-Za-z0-9]+", "-"), 1, 60)
    return F.concat_ws("-", slug, F.md5(value))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
