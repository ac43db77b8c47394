"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.identifiers import KINDS
from tillbook.llm.line_duplicates import remove_duplicate_lines
from tillbook.llm.near_duplicates import near_duplicate_groups
from tillbook.llm.packing import pack_documents
from tillbook.llm.personal_data import (
    find_personal_data,
    train_tagger,
    generate_weak_labels,
)
from tillbook.llm.quality import evaluate_documents
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.scoring import score_documents
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.vocabulary import tokenizer_path
from tillbook.sources.tables import get_table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
FOLDS = 10


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether its host is blocked."""
    return evaluate_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        F.round("host_rate", 9).alias("host_rate"),
        "host_blocked",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return remove_duplicate_lines(read_corpus_table(spark, data_dir)).drop("original")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remainder."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum overlap."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("overlap").alias("overlap")
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(leak_stats, "doc_id", "left")
        .select(
            "doc_id", F.isnotnull("n_items").alias("contaminated"), "n_items", "overlap"
        )
        .fillna(0)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches only."""
    docs = read_corpus_table(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(docs, train_tagger(generate_weak_labels(docs))).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    return score_documents(read_corpus_table(spark, data_dir), held_out)
