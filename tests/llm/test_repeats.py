from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_from_records,
    make_documents,
    generate_text,
    replace_random_words,
)
from tests.support import rows
from tillbook.llm import queries
from tillbook.llm.batches import PackedTexts
from tillbook.llm.repeats import remove_repeats, find_repeat_groups
from tillbook.llm.suffix_array import find_maximal_repeats


def brute_force_remove_repeats(records, width: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(records):
        data = (text or "").encode()
        keep_mask = [True] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                keep_mask[start : start + width] = [False] * width
            seen.add(data[start : start + width])
        boundaries = [
            i for i, (a, b) in enumerate(pairwise([True, *keep_mask, True])) if a != b
        ]
        spans = list(zip(boundaries[::2], boundaries[1::2]))
        results.append((doc_id, len(data), spans, bytes(compress(data, keep_mask))))
    return results


@pytest.mark.parametrize("seed", range(40))
def test_maximal_repeats_match_brute_force(seed):
    rng = Random(seed)
    strings = [bytes(rng.choices(b"\x00a\xff", k=rng.randint(1, 25))) for _ in range(6)]
    texts = PackedTexts.of(pa.array(strings))
    occurrences = defaultdict(set)
    before = defaultdict(set)
    after = defaultdict(set)
    for doc_index, (data, offset) in enumerate(zip(strings, texts.offsets)):
        for start in range(len(data)):
            for end in range(start + 3, len(data) + 1):
                occurrences[data[start:end]].add(offset + start)
                before[data[start:end]].add(data[:start][-1:] or doc_index)
                after[data[start:end]].add(data[end:][:1] or doc_index)
    maximal = [
        repeat
        for repeat in occurrences
        if min(len(before[repeat]), len(after[repeat])) > 1
    ]

    actual = []
    for lengths, counts, positions in find_maximal_repeats(texts, 3):
        actual += zip(lengths, map(sorted, np.split(positions, np.cumsum(counts))))
    assert sorted(actual) == sorted(
        (len(repeat), sorted(occurrences[repeat])) for repeat in maximal
    )


@pytest.mark.parametrize(("width", "per_anchor"), [(100, 8192), (100, 5), (13, 40)])
def test_remove_repeats_matches_brute_force(
    spark, large_corpus, monkeypatch, width, per_anchor
):
    monkeypatch.setattr("tillbook.llm.repeats.MAX_ANCHOR_SEGMENTS", per_anchor)
    rng, passage = Random(0), generate_text(1, 60)
    letters = "".join(rng.choices("abcdefgh", k=2 * width))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n % 9)} {passage} {generate_text(-n, n % 7)}"
            for n in range(10, 50)
        ),
        *(replace_random_words(passage, n, 2) for n in range(10)),
        *[passage] * 20,
        *(
            letters[:width],
            f"<{letters[:width]}>",
            letters[1 - width :],
            letters[1 - width :],
        ),
        *(
            f"{generate_text(n, 30)}{chr(65 + n) * (width - 1 + n)}{generate_text(9 - n, 30)}"
            for n in range(4)
        ),
        *("".join(rng.choices("01", k=n)) * (300 // n + 2) for n in range(1, 130, 7)),
        "".join(rng.choices("xy", k=3_000)),
        generate_text(7, 20_000) + generate_text(7, 400),
    ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeats(make_documents_from_records(spark, records), width)
    assert rows(result_df.orderBy("doc_id")) == brute_force_remove_repeats(
        records, width
    )


def test_groups_list_all_occurrences_of_a_passage(spark):
    passage = "".join(Random(0).choices("abcdefgh", k=300))
    texts = [
        f"1{passage}2",
        *[f"33{passage}4"] * 2,
        f"5{passage}6{passage}",
        generate_text(1, 99),
    ]
    group_contents = defaultdict(set)
    group_doc_ids = defaultdict(list)
    covered = set()
    for group_id, doc_id, start, length in rows(
        find_repeat_groups(make_documents(spark, texts))
    ):
        group_contents[group_id].add(texts[doc_id][start : start + length])
        group_doc_ids[group_id].append(doc_id)
        covered |= {(doc_id, offset) for offset in range(start, start + length)}

    for group_id, [content] in group_contents.items():
        assert sorted(group_doc_ids[group_id]) == (
            [0, 1, 2, 3, 3] if content in passage else [1, 2]
        )
    assert len(covered) == 3 * 300 + 2 * 303


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    text = generate_text(1, 50)
    docs_df = make_documents_from_records(
        spark, [(1, text), (1, text), (1, None), (None, text)]
    )
    assert rows(remove_repeats(docs_df)) == brute_force_remove_repeats([(1, text)], 100)
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = rows(queries.read_corpus_table(spark, data_dir), "doc_id", "text")
    assert sorted(rows(queries.repeated_passages(spark, data_dir))) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(records, 100)
    ]
