"""Helpers for document tables and for processing whole texts in size-bounded batches.

A document table has an integer `doc_id` and a `text` column. Operators select these two columns
first, so other input columns cannot collide with their internal column names.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import slice_by_size

# Target bytes of text per batch. A larger document is still processed whole.
BATCH_BYTES = 2 << 20

# Spark defaults to 64 MiB Arrow batches, and an executor holds several copies off-heap.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * BATCH_BYTES

# Added to each row's text size so that batches of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 sequences to replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    _limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_columns
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null id, keeping the lexicographically greatest text."""
    docs_with_id = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    return docs_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _bounded_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, batch_bytes
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty batches of about `batch_bytes` bytes of text."""
    for batch in batches:
        for chunk in _bounded_slices(batch["text"], batch_bytes):
            yield batch[chunk]


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `function` as an Arrow UDF to batches of whole texts, producing one result per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _bounded_slices(texts, batch_bytes):
                yield function(texts[chunk])

    _limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so Spark does not evaluate the UDF in both a filter and a projection.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_text())
