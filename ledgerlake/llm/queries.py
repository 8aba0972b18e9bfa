"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language,
    lm_scoring,
    packing,
    pii,
    substrings,
    token_counts,
    toxicity,
)
from ledgerlake.llm.pii_examples import labelled_examples
from ledgerlake.llm.pii_rules import RULE_KINDS
from ledgerlake.llm.vocabularies import Encoder, get_tokenizer_path, load_word_pieces
from ledgerlake.llm.words import WHITE_SPACE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag rows excluded from training: one of `num_folds` folds, plus rows with a null id."""
    in_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds == 2
    return F.coalesce(in_fold, F.lit(True)).alias("held_out")


def byte_bpe_encoder() -> Encoder:
    return Encoder(
        get_tokenizer_path("byte_bpe_50k.json"),
        get_tokenizer_path("byte_bpe_50k.tiktoken"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(docs, labels.filter(~held_out(4)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return their positions and checksums."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.split_documents(docs, byte_bpe_encoder()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return packing.pack_pieces(pieces, packing.shard_count(docs))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and greedy word-piece tokens per document, using a 32,000-piece vocabulary."""
    vocab = load_word_pieces(get_tokenizer_path("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocab)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count exact and fuzzy matches of benchmark passages in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_identifier(docs.filter(~held_out(4)))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    # Skip single spaces: they are the most common separator and are already normalized.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized = F.regexp_replace(
        F.btrim("text", F.lit(WHITE_SPACE)), whitespace_pattern, " "
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scores = lm_scoring.score_texts(
        read_table(spark, data_dir, "documents"), ~held_out(7)
    )
    return scores.select("doc_id", held_out(7), *scores.columns[1:])


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    rule = jaccard_join.SimilarityRule(shingle_words=3, threshold=0.9)
    return jaccard_join.find_similar_groups(
        read_table(spark, data_dir, "documents"), rule
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (same label, cosine >= 0.93) and its connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained on 75% of the labels."""
    model = toxicity_model(spark, data_dir)
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(4), "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with rule match counts per kind."""
    tagger = pii.fit_span_tagger(labelled_examples(spark))
    detections = pii.find_personal_data(
        read_table(spark, data_dir, "documents"), tagger
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        )
        return F.array_join(texts, ",")

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


QUERIES = (
    packed_pieces,
    word_piece_counts,
    benchmark_contamination,
    document_languages,
    repeated_passages,
    language_model_scores,
    shingle_components,
    embedding_components,
    toxicity_scores,
    personal_data_spans,
)
