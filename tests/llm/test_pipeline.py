from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    replace_random_words,
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)


def write_tables(spark, data_dir, documents: list, items: list) -> str:
    with_clashing_columns(table(spark, documents)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = Random(12)
    languages = list(SYLLABLES) * 30
    clean_rows = [
        (n, random_text(rng, 100, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(languages)
    ]
    item = random_text(rng, 30)
    injected_rows = [
        (100, clean_rows[0][1], "north", "s1"),
        (101, replace_random_words(rng, clean_rows[3][1], 1), "north", "s2"),
        (
            102,
            f"{random_text(rng, 80)} {replace_random_words(rng, item, 3)}",
            "north",
            "s3",
        ),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + injected_rows + make_edge_case_documents(),
        [(0, item)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    raw, identified, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - identified == Counter([9000, 9001, 9002, 9003, None])
    assert identified - deduplicated == Counter([100, 101, 9005, 9006])
    assert deduplicated - decontaminated == Counter([102])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert sharded == mixed
    assert docs.select("shard", "position").distinct().count() == mixed.total()


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result.count() == 0 and {"doc_id", "text", "shard", "position"} <= set(
        result.columns
    )
