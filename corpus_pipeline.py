"""Transform raw documents into packed training sequences in five stages.

    spark-submit --py-files ledgerlake.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Results are materialized to shared storage, so losing an executor does not recompute a stage.
Texts are never truncated, and extra columns of any name pass through until packing. Only the
near-duplicate stage compares rows; the others do not special-case duplicate rows or null ids.
See `ledgerlake.llm.queries` for the tables in the data folder.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.pii import fit_span_tagger, redact
from ledgerlake.llm.pii_examples import labelled_examples
from ledgerlake.llm.queries import byte_bpe_encoder, read_table, toxicity_model
from ledgerlake.llm.stages import stored
from ledgerlake.llm.toxicity import drop_toxic
from ledgerlake.session import build_session
from ledgerlake.storage import temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Keep texts with no words."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping each cluster's lowest id.

    Duplicate ids are kept once. Texts with no words and rows with null ids never match and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars` if present. All rows are kept and null text stays null."""
    redacted = redact(docs, fit_span_tagger(labelled_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with token ids and sequence positions. Treat null text as empty."""
    return pack_documents(docs, byte_bpe_encoder()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in `sf_dir`. Every stage accepts empty input."""
    docs, (*cleaning_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with temporary_folder(spark) as temp_dir:
        for _, stage in cleaning_stages:
            docs = stored(stage(spark, docs, sf_dir), temp_dir)
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
