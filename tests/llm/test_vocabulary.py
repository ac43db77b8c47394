from __future__ import annotations

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillbook.llm.batches import PackedTexts
from tillbook.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tillbook.llm.vocabulary import ChunkCache, split_into_chunks, tokenizer_path


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_chunked_tokenization_matches_full_text(name):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    parts = [*"  \n\t\r'..,,!@[`{éΣς́\xa0漢1azAZ", "'s", "'LL", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=n % 20)) for n in range(20_000)]
    chunks, offsets = split_into_chunks(PackedTexts.of(pa.array(texts)))
    chunks = chunks.to_arrow().cast(pa.string()).to_pylist()
    for text, (start, end) in zip(texts, pairwise(offsets)):
        ids = [
            token
            for chunk in chunks[start:end]
            for token in tokenizer.encode(chunk).ids
        ]
        assert ids == tokenizer.encode(text).ids, repr(text)


def test_full_cache_retains_earliest_chunks_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr("tillbook.llm.vocabulary.MEMO_BYTES", 2_000)
    computed = []
    cache = ChunkCache(
        lambda chunks: computed.extend(chunks) or map(int, chunks), pa.int32()
    )
    for start in range(1, 1_000, 25):
        numbers = [0, *range(start, start + 50)]
        assert cache(pa.array([b"%d" % n for n in numbers])).to_pylist() == numbers
    assert computed.count("0") == 1
    assert len(computed) > len(set(computed))
    assert cache(pa.array([], pa.binary())).to_pylist() == []
