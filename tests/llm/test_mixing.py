from collections import Counter, defaultdict
from itertools import accumulate, cycle
from random import Random

import pytest

from emberlake.llm.mixing import assign_cyclic_weights, plan_mix
from emberlake.llm.queries import source_mix, plan_standard_mix
from tests.llm.corpus import (
    WORD_PATTERN,
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import read_rows, rows_of

WEIGHT_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_each_sample_source_is_within_one_document_of_target(spark, sample_dir):
    sizes = defaultdict(dict)
    for row in read_rows(sample_dir, "documents"):
        sizes[row["source"]][row["doc_id"]] = len(WORD_PATTERN.findall(row["text"]))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    targets = compute_redistributed_targets(
        totals, dict(zip(sorted(sizes), cycle((5, 2, 1))))
    )
    result = {row.doc_id: row for row in source_mix(spark, sample_dir).collect()}
    max_doc_size = max(row.size for row in result.values())
    for source, doc_sizes in sizes.items():
        rows = [result.pop(doc_id) for doc_id in doc_sizes]
        assert [row.size for row in rows] == list(doc_sizes.values())
        assert {row.source_size for row in rows} == {totals[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max_doc_size
    assert not result


def test_schedule_interleaves_sources_by_weight_and_stops_at_budget(spark):
    rng = Random(3)
    sources = ["big"] * 200 + ["small"] * 100 + ["unweighted"] * 20
    docs = table(
        spark,
        [(n, random_text(rng, 10), None, source) for n, source in enumerate(sources)],
    )
    weights = table(spark, [("big", 3.0), ("small", 1.0)], WEIGHT_SCHEMA)
    schedule = plan_mix(docs, weights, 1.0, 2).schedule.orderBy("word_offset").collect()
    assert [row.word_offset for row in schedule] == list(range(0, 3200, 10))
    running_big_counts = accumulate(row.key.source == "big" for row in schedule)
    assert all(
        abs(big_count - 0.75 * count) <= 1
        for count, big_count in enumerate(running_big_counts, 1)
    )
    assert Counter((row.key.source, row.epoch) for row in schedule) == {
        ("big", 0): 200,
        ("big", 1): 40,
        ("small", 0): 80,
    }
    repartitioned_schedule = plan_mix(docs.repartition(7), weights, 1.0, 2).schedule
    assert repartitioned_schedule.orderBy("word_offset").collect() == schedule


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, [(0, "", None, source) for source in (None, "😀", "ａ", "a", "B", "a")]
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "ａ": 1, "😀": 5, None: 2}


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "blank", "empty"]
)
def test_applied_mix_matches_plan_for_edge_case_rows(spark, rows):
    docs = with_clashing_columns(table(spark, rows))
    mix = plan_standard_mix(docs)
    planned_rows = mix.documents.collect()
    mixed_df = mix.apply(docs)
    assert len(planned_rows) == len(set(rows)) and mixed_df.columns == docs.columns
    mixed_rows = rows_of(mixed_df, "doc_id", "text")
    assert Counter(
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text in mixed_rows
    ) == Counter({(row.key.doc_id, row.size): row.copies for row in planned_rows})
    assert sum(row.taken for row in planned_rows) <= 1.5 * sum(
        row.size for row in planned_rows
    )
