from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_from_records,
    make_documents,
    generate_text,
)
from tests.support import rows
from tillbook.llm import queries
from tillbook.llm.packing import PackingConfig, find_optimal_cuts, pack_documents
from tillbook.llm.vocabulary import tokenizer_path

SMALL_PACKING_CONFIG = PackingConfig(
    64, sentence_penalty=4, mid_sentence_penalty=20, shard_bytes=3_000
)


@pytest.mark.parametrize("seed", range(30))
def test_cut_cost_matches_quadratic_reference(seed):
    rng, length = Random(seed), 20
    positions = [
        0,
        *accumulate(rng.choices(range(1, 21), [1 / n for n in range(1, 21)], k=60)),
    ]
    penalties = [rng.choice([0, 3, 30]) for _ in positions]
    min_costs = {0: 0}
    for end, penalty in zip(positions[1:], penalties[1:]):
        candidate_costs = [
            cost + length - (end - start)
            for start, cost in min_costs.items()
            if end - start <= length
        ]
        min_costs[end] = penalty + min(candidate_costs)

    cuts = find_optimal_cuts(positions, penalties, length)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert max(np.diff(cuts)) <= length
    cost = sum(
        length - (end - start) + penalties[positions.index(end)]
        for start, end in pairwise(cuts)
    )
    assert cost == min_costs[positions[-1]]


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_sequences_reconstruct_documents_in_order(spark, large_corpus, name):
    rng = Random(0)
    parts = [*" \n\t '.,!éÉ́漢1aB", " ", "'s", "'LL", "the", "<|endoftext|>"]
    fuzz_texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    ordered_texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "no full stop " * 400,
        *(generate_text(n, 7 * n) for n in range(30)),
    ]
    texts = {n**5 - 1_000: text for n, text in enumerate(ordered_texts)}
    segments = pack_documents(
        make_documents(spark, texts), tokenizer_path(name), SMALL_PACKING_CONFIG
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = {
        doc_id: [*tokenizer.encode(text or "").ids, 2] for doc_id, text in texts.items()
    }
    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    for segment in segments.orderBy("sequence_id", "offset").collect():
        token_ids = np.frombuffer(segment.token_ids, "<u4").tolist()
        assert (segment.start, segment.length) == (
            len(reconstructed[segment.doc_id]),
            len(token_ids),
        )
        assert segment.doc_tokens == len(expected[segment.doc_id])
        assert segment.offset == sequence_lengths[segment.sequence_id]
        reconstructed[segment.doc_id] += token_ids
        sequence_lengths[segment.sequence_id] += segment.length
    assert list(reconstructed.items()) == list(expected.items())
    assert max(sequence_lengths.values()) <= SMALL_PACKING_CONFIG.sequence_length


@pytest.mark.parametrize(("penalty", "lengths"), [(1, [6, 4, 3, 6]), (11, [6, 7, 6])])
def test_splits_document_only_when_padding_saved_exceeds_penalty(
    spark, penalty, lengths
):
    docs = make_documents(spark, ["a b c d e", "a b c. d e", "a b c d e"])
    config = replace(
        SMALL_PACKING_CONFIG,
        sequence_length=10,
        mid_sentence_step=5,
        sentence_penalty=penalty,
    )
    segments = pack_documents(docs, tokenizer_path(queries.PACKING_TOKENIZER), config)
    assert [
        n for (n,) in rows(segments.orderBy("sequence_id", "offset"), "length")
    ] == lengths


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    tokenizer_file = tokenizer_path(queries.PACKING_TOKENIZER)
    docs = make_documents_from_records(
        spark, [(1, "a"), (1, "b c"), (1, "b c"), (None, "d"), (2, None)]
    )
    segments = pack_documents(docs, tokenizer_file)
    assert sorted(rows(segments, "doc_id", "length")) == [(1, 3), (2, 1)]
    assert rows(
        pack_documents(make_documents(spark, [None]), tokenizer_file), "length"
    ) == [(1,)]
    assert pack_documents(make_documents(spark, []), tokenizer_file).count() == 0


def test_query_has_low_padding_and_matching_checksums(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    texts = rows(queries.read_corpus_table(spark, sf_dir), "doc_id", "text")
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts
    }
    segments = queries.packed_sequences(spark, sf_dir).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert total_tokens > 0.99 * 4096 * len(
        {segment.sequence_id for segment in segments}
    )
