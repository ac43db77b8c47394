from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    replace_random_words,
)
from tests.support import rows, table
from tillbook.llm.queries import PACKING_TOKENIZER, read_corpus_table
from tillbook.llm.vocabulary import tokenizer_path
from tillbook.sources.tables import get_table_path
from tillbook.workspace import stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, sf_dir: str, records: list[tuple], items: list[str]) -> None:
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    table(spark, f"{DOCUMENTS_SCHEMA}, {extra_schema}", records).write.parquet(
        get_table_path(sf_dir, "documents")
    )
    benchmark = table(spark, "item_id long, text string", enumerate(items))
    benchmark.write.parquet(get_table_path(sf_dir, "benchmark"))


def test_each_stage_removes_expected_documents(spark, tmp_path):
    footer = generate_text(1, 30)
    article = generate_text(2, 200)
    item = generate_text(3, 30)
    essay = generate_text(4, 9_000)
    rewrapped = replace_random_words(article, 0, 1).replace(". ", ".\n")
    records = [
        *[(1, f"{article}\n{footer}")] * 2,
        (2, f"{essay}\n{replace_random_words(footer, 0, 1)}"),
        (3, f"{article}\n{footer}"),
        (4, rewrapped),
        (5, f"{generate_text(5, 50)} {item} {generate_text(6, 50)}"),
        (6, generate_text(7, 50).replace(" ", " ### ")),
        (None, generate_text(8, 50)),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    write_tables(spark, str(tmp_path), records, [item])

    docs = source_df = read_corpus_table(spark, str(tmp_path))
    doc_ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        stage_input_df, docs = docs, stage(stage_fn(spark, docs, str(tmp_path)))
        doc_ids_by_stage.append({doc_id for (doc_id,) in rows(docs, "doc_id")})
    assert doc_ids_by_stage == [
        {1, 2, 3, 4, 5},
        {1, 2, 4, 5},
        {1, 2, 5},
        {1, 2},
        {1, 2},
    ]

    texts = [f"{article}\n{footer}", essay]
    assert rows(stage_input_df.orderBy("doc_id"), "text", "n_chars") == [
        (t, len(t)) for t in texts
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    packed = b"".join(
        ids for (ids,) in rows(docs.orderBy("sequence_id", "offset"), "token_ids")
    )
    expected = [token for text in texts for token in [*tokenizer.encode(text).ids, 2]]
    assert np.frombuffer(packed, "<u4").tolist() == expected


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
