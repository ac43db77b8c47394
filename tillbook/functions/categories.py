"""Map free-text categories to labels using ordered keyword rules."""

from __future__ import annotations

import operator
import re
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import empty_as_null, strip
from tillbook.settings import CategoryRule


@cache
def normalise_category_text(name: str) -> Column:
    """Trim and lowercase the full value. Return null if the input is null or empty."""
    return F.lower(strip(empty_as_null(name)))


@cache
def extract_search_text(name: str) -> Column:
    """Extract the normalised first line for rule matching. Later lines are treated as remarks."""
    return F.substring_index(normalise_category_text(name), "\n", 1)


@cache
def rule_matches(name: str, rule: CategoryRule) -> Column:
    """Check whether any of the rule's alternatives occurs in the value's first line."""
    return _matches(extract_search_text(name), rule)


@cache
def category_label(name: str, rules: tuple[CategoryRule, ...]) -> Column:
    """Return the label of the first rule that matches the raw value, or null if none matches."""
    return _first_matching_label(extract_search_text(name), rules)


@cache
def label_search_text(name: str, rules: tuple[CategoryRule, ...]) -> Column:
    """Like ``category_label``, but takes pre-extracted search text to keep the query plan small."""
    return _first_matching_label(F.col(name), rules)


def _first_matching_label(text: Column, rules: tuple[CategoryRule, ...]) -> Column:
    first_rule, *remaining_rules = rules
    label = F.when(_matches(text, first_rule), first_rule.label)
    for rule in remaining_rules:
        label = label.when(_matches(text, rule), rule.label)
    return label


def _matches(text: Column, rule: CategoryRule) -> Column:
    return reduce(
        operator.or_,
        [
            _matches_alternative(text, alternative)
            for alternative in rule.pattern.split("|")
        ],
    )


def _matches_alternative(text: Column, alternative: str) -> Column:
    first_keyword, *remaining_keywords = alternative.split(".*")
    if not remaining_keywords:
        return text.contains(first_keyword)
    like_pattern = re.sub(r"([\\%_])", r"\\\1", alternative).replace(".*", "%")
    return text.contains(first_keyword) & text.like(f"%{like_pattern}%")
