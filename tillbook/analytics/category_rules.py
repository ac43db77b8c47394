"""Audit category rules against observed spellings and evaluate the impact of draft rule sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.categories import (
    category_label,
    normalise_category_text,
    rule_matches,
    extract_search_text,
)
from tillbook.functions.numbers import parse_number, total
from tillbook.operators.joins import join_lookup
from tillbook.settings import Settings
from tillbook.workspace import checkpoint

DROPPED_LABEL = "(dropped)"

# Maximum length of the n-grams used as join keys between texts and candidate rules.
_MATCH_PREFIX_LENGTH = 3


def category_text_audit(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return the label, number of matching rules and sales for each category spelling."""
    rules = settings.category_rules
    match_count = sum(rule_matches("category", rule).cast("long") for rule in rules)
    return (
        _aggregate_by_spelling(raw.filter("category <> ''"))
        .groupBy(
            normalise_category_text("category").alias("category_text"),
            category_label("category", rules).alias("label"),
            match_count.alias("matching_rules"),
        )
        .agg(*_build_sum_aggregates())
    )


def rule_set_impact(
    raw: DataFrame, draft_rules: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate line counts and sales by ``rule_set``, ``current_label`` and ``draft_label``.

    Args:
        raw: The raw sales sheet.
        draft_rules: Any number of rules with ``rule_id``, ``rule_set``, ``priority``, ``pattern``,
            ``label`` and ``allowed``. Patterns use the ``CategoryRule`` syntax.
        settings: Settings containing the current rules.
    """
    current_label = F.coalesce(
        category_label("category", settings.category_rules), F.lit(DROPPED_LABEL)
    )
    texts = checkpoint(
        _aggregate_by_spelling(raw)
        .groupBy(
            extract_search_text("category").alias("text"),
            current_label.alias("current_label"),
        )
        .agg(*_build_sum_aggregates())
    )
    labelled = _apply_draft_rules(texts, draft_rules).filter(F.isnotnull("draft_label"))

    # Start each rule set with all lines dropped, then apply deltas for the lines it labels.
    # The baseline totals have only one row per current label.
    totals = texts.groupBy("current_label").agg(*_build_sum_aggregates())
    totals_array = totals.agg(F.collect_list(F.struct(*totals.columns))).scalar()
    baseline = (
        draft_rules.select("rule_set")
        .distinct()
        .withColumn("totals", totals_array)
        .select(
            "rule_set", F.lit(DROPPED_LABEL).alias("draft_label"), F.inline("totals")
        )
    )
    deltas = labelled.selectExpr(
        "rule_set",
        "current_label",
        f"stack(2, draft_label, lines, total_sales, '{DROPPED_LABEL}', -lines, -total_sales)"
        " AS (draft_label, lines, total_sales)",
    )
    impact = baseline.unionByName(deltas).groupBy(
        "rule_set", "current_label", "draft_label"
    )
    return impact.agg(*_build_sum_aggregates()).filter("lines > 0")


def _aggregate_by_spelling(raw: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by raw category value, so rules run once per spelling."""
    sales = total(parse_number("totalAmount"))
    return raw.groupBy("category").agg(
        F.count("*").alias("lines"), sales.alias("total_sales")
    )


def _build_sum_aggregates() -> list[Column]:
    return [F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales")]


def _apply_draft_rules(texts: DataFrame, draft_rules: DataFrame) -> DataFrame:
    """Label each matched text with the highest-precedence rule per rule set, or null if disallowed.

    A pattern alternative can only match a text that contains its literal prefix. Using the prefix
    as a join key allows an equi-join instead of a cross join of rules and texts.
    """
    alternatives = draft_rules.withColumn(
        "option", F.explode(F.split("pattern", r"\|"))
    )
    first_literal = F.regexp_extract("option", r"(?s)^(?:\.\*)*+(.*?)(?:\.\*|\z)", 1)
    escaped = F.regexp_replace("option", r"[\\%_]", r"\\$0")
    alternatives = alternatives.withColumns(
        {
            "probe": F.substring(first_literal, 1, _MATCH_PREFIX_LENGTH),
            "like": F.concat(
                F.lit("%"), F.replace(escaped, F.lit(".*"), F.lit("%")), F.lit("%")
            ),
        }
    )
    ngrams = [
        F.regexp_extract_all("text", F.lit(rf"(?s)(?=(.{{{length}}}))"))
        for length in range(_MATCH_PREFIX_LENGTH + 1)
    ]
    text_ngrams = texts.withColumn(
        "probe", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    precedence = F.struct(F.isnull("priority"), "priority", "rule_id")
    return (
        join_lookup(text_ngrams, alternatives, ["probe"], spread_by=["text"])
        .filter(F.like("text", "like"))
        .groupBy("rule_set", *texts.columns)
        .agg(
            F.min_by(F.when(F.col("allowed"), F.col("label")), precedence).alias(
                "draft_label"
            )
        )
    )
