"""Strictly typed JSON field extraction. Values of the wrong JSON type are treated as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps Spark variant types to JSON types. `"12"` and `12.0` are not integers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Spark limits a parsed variant to 128 MiB. Payloads up to this size always stay below that limit.
SAFE_PAYLOAD_BYTES = 24 << 20

# Accept only standard JSON, with no length limit on strings or numbers.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def with_json_object(df: DataFrame, payload_col: str, output_col: str) -> DataFrame:
    """Add a variant column for `get_typed_field`; null unless the payload is a single JSON object.

    Duplicate keys resolve to the last value. This needs a Spark config that remains set for the
    session. Spark ignores trailing content after the first JSON value, so the payload is wrapped
    in an array with its own hash as a sentinel to verify that it parses completely.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.xxhash64(payload_col)
    wrapped = F.concat(
        F.lit("["), payload_col, F.lit(","), digest.cast("string"), F.lit("]")
    )
    parsed = F.from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS)
    is_complete = F.try_variant_get(F.get(output_col, 1), "$", "bigint") == digest
    is_object = F.regexp_like(payload_col, F.lit(r"\A\s*\{"))
    # Use explode to stop Spark from re-evaluating each expression wherever it is referenced.
    for expr in (parsed, F.when(is_object & is_complete, F.get(output_col, 0))):
        df = df.withColumn(output_col, F.explode(F.array(expr)))
    return df


def get_typed_field(document: Column | str, path: str, data_type: str) -> Column:
    """Return the `bigint`, `double` or `string` at a dotted, case-sensitive path, or null."""
    value = F.try_variant_get(document, f"$.{path}", "variant")
    variant_type = F.schema_of_variant(value)
    if data_type == "double":
        return F.when(
            variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(data_type)
        )
    return F.when(variant_type == data_type.upper(), value.try_cast(data_type))


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant, using `integer` for integers that fit in 64 bits."""
    variant_type = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return type_map[variant_type]
