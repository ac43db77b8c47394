from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_from_records,
    make_documents,
    generate_text,
)
from tests.support import assert_same_rows, get_query_plan, rows
from tillbook.llm import queries
from tillbook.llm.token_counts import count_merges, count_tokens
from tillbook.llm.vocabulary import ChunkCache, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.COUNTING_TOKENIZER)


def compute_reference_token_counts(tokenizer_file: str, records) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in records
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("a" * 8, {("a", "a"): 0, ("aa", "aa"): 1}) == 6
    assert count_merges("", {}) == 0


def test_counts_match_reference_tokenizer_on_edge_cases(spark, tokenizer_file):
    rng = Random(0)
    parts = [*" \n\t\r 　'.,é漢1a", " ", " ", "'s", "'ll", "the", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3_000)
    ]
    records = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 200_000), "ab" * 100_000]
        )
    )
    records += [(None, "no id"), (7, "repeated"), (7, "repeated")]
    counts_df = count_tokens(
        make_documents_from_records(spark, records), tokenizer_file
    )
    assert_same_rows(
        rows(counts_df), compute_reference_token_counts(tokenizer_file, records)
    )


def test_query_matches_reference_tokenizer_without_shuffle(
    spark, data_root, tokenizer_file
):
    data_dir = str(data_root / "sf0.01")
    records = rows(queries.read_corpus_table(spark, data_dir), "doc_id", "text")
    expected = [
        (*row, row[2] > 1024)
        for row in compute_reference_token_counts(tokenizer_file, records)
    ]
    result_df = queries.token_counts(spark, data_dir)
    assert_same_rows(rows(result_df), expected)
    assert "Exchange" not in get_query_plan(result_df)


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer_file):
    assert count_tokens(make_documents(spark, []), tokenizer_file).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents(spark, []), tokenizer_path(queries.PACKING_TOKENIZER)
        )


def test_cache_computes_only_new_chunks_until_full(monkeypatch):
    computed = []
    cache = ChunkCache(
        lambda chunks: computed.extend(chunks) or map(len, chunks), pa.int32()
    )
    assert cache(pa.array([b"a", b"bb"])).to_pylist() == [1, 2]
    assert cache(pa.array([b"", b"bb"])).to_pylist() == [0, 2]
    monkeypatch.setattr("tillbook.llm.vocabulary.MEMO_BYTES", 0)
    assert cache(pa.array([b"a"])).to_pylist() == [1]
    assert computed == ["a", "bb", "", "a"]
