"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are written to shared storage, so losing an executor only requires recomputing the current stage.
All stages but the last preserve the input columns and return one row per ``doc_id``: null ids are
dropped, and duplicate ids keep the row with the maximum text. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.line_duplicates import drop_duplicate_lines
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.queries import PACKING_TOKENIZER, read_corpus_table
from tillbook.llm.vocabulary import tokenizer_path
from tillbook.workspace import make_unique_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents and sources. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty.

    Texts that were already null or blank are kept. ``n_chars`` is recomputed if present.
    """
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words are always kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per sequence segment. A null or empty text yields only the EOS token."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        path = make_unique_path(spark, name)
        with scratch_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
