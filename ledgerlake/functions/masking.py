"""PII masks, defined once and exposed as both column expressions and SQL functions."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import quoted

# Placeholders for the masked part of each PII type, and the pattern for stripping street numbers.
SSN_PREFIX = "XXX-XX-"
PHONE_AREA_CODE = "(***)"
PHONE_PREFIX = "(***) ***-"
ACCOUNT_PREFIX = "********"
EMAIL_INFIX = "***@"
STREET_NUMBER_PATTERN = r"^[0-9]+\s+"

# Strict mode fully masks values shorter than this, since a partial mask would reveal most of them.
STRICT_MIN_LENGTH = 8


def mask_sql(value: str, strict: bool = False) -> dict[str, str]:
    """Return the SQL for each mask type over the string expression `value`. Nulls stay null."""

    def visible_length_sql(count: int, expr: str) -> str:
        return (
            f"if(length({expr}) < {STRICT_MIN_LENGTH}, 0, {count})"
            if strict
            else str(count)
        )

    suffix = f"right({value}, {visible_length_sql(4, value)})"
    local_part = f"substring_index({value}, '@', 1)"
    prefix = f"left({value}, {visible_length_sql(2, local_part)})"
    return {
        "ssn": f"'{SSN_PREFIX}' || {suffix}",
        "phone": f"'{PHONE_PREFIX}' || {suffix}",
        "account": f"'{ACCOUNT_PREFIX}' || {suffix}",
        "email": f"{prefix} || '{EMAIL_INFIX}' || get(split({value}, '@'), 1)",
        "address": f"regexp_replace({value}, r'{STREET_NUMBER_PATTERN}', '')",
    }


def mask(mask_type: str, column: str, strict: bool = False) -> Column:
    """Mask a column as an `ssn`, `phone`, `account`, `email` or `address`."""
    return F.expr(mask_sql(f"string({quoted(column)})", strict)[mask_type])


def register_masks(
    spark: SparkSession, schema: str | None = None, strict: bool = False
) -> None:
    """Register `mask_ssn`, `mask_phone`, etc. as SQL functions in `schema` or for the session.

    Spark inlines SQL functions into the calling query, so they add no overhead compared to `mask`.
    """
    scope = f"FUNCTION {schema}." if schema else "TEMPORARY FUNCTION "
    for mask_type, body in mask_sql("clear", strict).items():
        spark.sql(
            f"CREATE OR REPLACE {scope}mask_{mask_type}(clear STRING) RETURN {body}"
        )


def is_unmasked(mask_type: str, column: str) -> Column:
    """Check whether an `ssn`, `phone` or `email` lacks its mask placeholder. Nulls stay null."""
    value = F.col(column)
    if mask_type == "email":
        return ~value.contains(EMAIL_INFIX)
    return ~value.startswith({"ssn": SSN_PREFIX, "phone": PHONE_AREA_CODE}[mask_type])
