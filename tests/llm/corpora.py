"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ché ñu öl".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "one",
    "Tabs\tand\x0bfeeds\x0c,  doubled   spaces \n\n and a trailing one ",
    "no break spaces   and \x1c separators\x85 here",
    "Émile's 1,234.5 İstanbul ΣΊΣΥΦΟΣ é ́x 漢字かな。次の文 🙂👍🏽",
    "nul\x00bytes\x00\x00 inside",
    "a special<|endoftext|> string <|endoftext|>\n<|startoftext|>",
    "x" * 5_000,
]

# Names that the operators also use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "offset",
    "shard",
    "kept",
    "host",
    "row",
    "start",
    "n_words",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no word n-grams."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in", "a"])
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return stem + rng.choice(["", "", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new random words."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = "".join(rng.choices("qxyjc", k=7))
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping
) -> DataFrame:
    """Build documents keyed by index or mapping key, with extra columns to test name collisions."""
    records = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_from_records(spark, records)


def make_documents_from_records(
    spark: SparkSession, records: Iterable[tuple]
) -> DataFrame:
    docs = table(spark, "doc_id long, text string", records).repartition(3)
    return docs.withColumns(
        {name: F.lit("extra") for name in ("source", *CONFLICTING_COLUMNS)}
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def brute_force_components(sets: Mapping[Hashable, set], threshold_pct: int) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard."""
    labels = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        a, b = sets[left], sets[right]
        if (
            a
            and labels[left] != labels[right]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                key: low if value == high else value for key, value in labels.items()
            }
    return labels
