from __future__ import annotations

import re
from random import Random

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_from_records,
    make_documents,
    generate_text,
    replace_random_words,
)
from tests.support import rows, table
from tillbook.llm.line_duplicates import (
    LineSimilarity,
    drop_duplicate_lines,
    group_similar_lines,
    minhash_buckets,
    remove_duplicate_lines,
)
from tillbook.llm.linking import find_similarity_components
from tillbook.workspace import stage


def brute_force_line_groups(texts: list[str | None]) -> list[tuple]:
    lines = {
        (doc_id, line_no): line.strip(" \t\v\f\r")
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        key: {
            line[start : start + 8] for start in range(max(len(line) - 7, bool(line)))
        }
        for key, line in lines.items()
    }
    duplicate_keys = {
        key
        for key, root in brute_force_components(shingle_sets, 80).items()
        if key != root
    }
    results = []
    for doc_id, text in enumerate(texts):
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in duplicate_keys
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return results


def test_line_dedup_matches_brute_force_without_python_udfs(
    spark, large_corpus, native_only
):
    rng, footer = Random(0), generate_text(1, 40)
    lines = [
        *[footer] * 40,
        *(replace_random_words(footer, n, 1 + n % 6) for n in range(60)),
        *(generate_text(n, 1 + n % 50) for n in range(100, 200)),
        *[
            "",
            " ",
            "ok",
            " ok\r",
            "OK",
            "漢字かな🙂" * 3,
            "漢字かな🙂" * 9,
            "漢字かな🙁" * 3,
        ],
        *[
            "abcdefghijklmnopq",
            "abcdefghijklmno",
            generate_text(3, 20),
            generate_text(3, 20) + "🙂",
        ],
        *[
            generate_text(2, 20_000),
            replace_random_words(generate_text(2, 20_000), 0, 9),
        ],
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start::30]) for start in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    result = native_only(remove_duplicate_lines(make_documents(spark, texts)))
    assert rows(
        result.orderBy("doc_id"), "doc_id", "text", "n_removed"
    ) == brute_force_line_groups(texts)


def test_lsh_banding_has_high_recall_at_threshold(spark):
    rng, lines = Random(0), []
    for pair_id in range(3_000):
        n_shingles = rng.choice([10, 40, 200, 1_000])
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n_shingles + 7))
        lines += [(2 * pair_id, line), (2 * pair_id + 1, line[: -n_shingles // 5])]
    buckets = minhash_buckets(
        table(spark, "id long, text string", lines), LineSimilarity()
    )
    collisions = (
        buckets.groupBy("bucket", F.expr("id div 2").alias("pair"))
        .count()
        .filter("count = 2")
    )
    assert collisions.select("pair").distinct().count() >= 0.99 * 3_000


def test_two_item_buckets_skip_pivot_and_bitmap_joins_skip_codegen(spark, monkeypatch):
    pivot_buckets, codegen_markers = [], []

    def stage_spy(df):
        staged_rows = df.collect()
        pivot_buckets.extend(row.bucket for row in staged_rows if "pivot" in df.columns)
        plan = df._jdf.queryExecution().executedPlan().toString()
        codegen_markers.extend(re.findall(r"(\*\(\d+\) )?\w+Join .*bit_count", plan))
        return stage(df)

    monkeypatch.setattr("tillbook.llm.corpus.stage", stage_spy)
    # Lines 3 and 4 (10 and 8 shingles) match exactly at the threshold; neither matches the pivot.
    lines = [
        generate_text(1, 40),
        generate_text(1, 40) + "!",
        "other",
        "abcdefghijklmnopq",
        "abcdefghijklmno",
    ]
    texts = table(spark, "id long, text string", list(enumerate(lines)))
    buckets = table(spark, "id long, bucket long", list(enumerate([7, 7, 8, 8, 8])))

    components = find_similarity_components(
        texts, buckets, LineSimilarity().shingles, 80
    )

    assert sorted(rows(components)) == [(0, 0), (1, 0), (3, 3), (4, 3)]
    assert pivot_buckets == [8]
    assert codegen_markers and not any(codegen_markers)


def test_copies_of_near_duplicate_line_are_grouped_with_original(spark):
    line = generate_text(1, 40)
    groups = group_similar_lines(
        make_documents(spark, [f"{line}\nother", f"\n{line}🙂\n{line}🙂"])
    )
    members = groups.groupBy("component_id").agg(
        F.collect_list(F.struct("doc_id", "kept"))
    )
    assert sorted(sorted(group) for _, group in rows(members)) == [
        [(0, True)],
        [(0, True), (1, False), (1, False)],
    ]


def test_drops_emptied_documents_and_preserves_columns(spark):
    records = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "c"),
        (2, "b\n\na"),
        (3, "c\na\nc"),
        (4, None),
    ]
    docs = make_documents_from_records(spark, records)
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(rows(deduped_df, "doc_id", "text")) == [
        (1, "a\nb"),
        (3, "c"),
        (4, None),
    ]
    assert drop_duplicate_lines(make_documents(spark, [])).count() == 0
