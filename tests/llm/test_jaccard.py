import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from emberlake.llm.jaccard import geometry, regions
from emberlake.llm.jaccard.geometry import JoinConfig, Region, ShingleSets
from emberlake.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from emberlake.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    WORD_PATTERN,
    replace_random_words,
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import read_rows, rows_of

# Limits low enough that a region of a few dozen documents must be split across tasks.
SMALL_TASK_OPTIONS = {"pivots": 4, "task_load": 2500, "set_load": 0}


def get_shingles(text: str) -> frozenset:
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_pairs_brute_force(
    sets: dict, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    pairs = []
    for a, b in combinations(sorted(sets), 2):
        if not sets[a].isdisjoint(sets[b]):
            intersection_size = len(sets[a] & sets[b])
            union_size = len(sets[a] | sets[b])
            pairs += [(a, b, intersection_size, union_size)] * (
                intersection_size >= threshold * union_size
            )
    return pairs


def find_connected_components(ids, edges) -> dict:
    neighbors, labels = defaultdict(list), {}
    for a, b, *_ in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbors[node]
    return labels


def compute_expected_groups(docs) -> list[tuple]:
    sets = {doc_id: get_shingles(text) for doc_id, text in docs}
    labels = find_connected_components(sets, find_pairs_brute_force(sets))
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sorted(sets)]


@pytest.fixture(scope="module")
def corpus():
    """Build dense and sparse clusters, a long chain, a shared passage, short texts and threshold cases."""
    rng = Random(10)
    dense_base, sparse_base, passage, chain_words = *(
        random_text(rng, n) for n in (120, 60, 50)
    ), random_words(rng, 900)
    texts = [
        replace_random_words(rng, dense_base, rng.randint(0, 3)) for _ in range(120)
    ]
    texts += [replace_random_words(rng, sparse_base, 2) for _ in range(70)]
    texts += [
        " ".join(chain_words[i : i + 80]) for i in range(0, 800, 4) if not 400 < i < 420
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(40)]
    texts += [random_text(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += ["a b", "A\x0bB ", "b a", "a\xa0b", "É", "é", "x " * 5, "x " * 50, "", " "]
    texts += [
        " ".join(f"{tag}{n}" for n in range(size))
        for tag, size in zip("ppqq", (12, 14, 11, 13))
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("seed", range(40))
def test_local_recursive_join_matches_brute_force(seed):
    rng = Random(seed)
    threshold = rng.choice(
        (Fraction(1, 2), Fraction(4, 5), Fraction(4, 5), Fraction(9, 10))
    )
    sets = {}
    for n in range(150):
        start = rng.randrange(rng.choice((5, 150, 600)))
        sets[n] = set(rng.sample(range(start, start + 40), rng.randint(34, 40)))
    flattened = np.concatenate([sorted(shingles) for shingles in sets.values()])
    shingle_sets = ShingleSets(
        np.arange(150),
        flattened,
        np.array([len(shingles) for shingles in sets.values()]),
    )
    region = Region(np.arange(150), np.ones(150, bool), False)
    expected_pairs = find_pairs_brute_force(sets, threshold)
    pivots = rng.choice((2, 5, 16))
    all_pairs = geometry.join(
        shingle_sets, region, JoinConfig(threshold, True, pivots)
    ).tolist()
    assert (
        sorted((min(a, b), max(a, b), *sizes) for a, b, *sizes in all_pairs)
        == expected_pairs
    )
    spanning_edges = geometry.join(
        shingle_sets, region, JoinConfig(threshold, False, pivots)
    ).tolist()
    assert find_connected_components(sets, spanning_edges) == find_connected_components(
        sets, expected_pairs
    )


def test_dense_cluster_around_pivot_is_connected_without_pairwise_comparisons():
    sets = [[*range(99), 1000 + n] for n in range(5000)]
    shingle_sets = ShingleSets(np.arange(5000), np.ravel(sets), np.full(5000, 100))
    region = Region(np.arange(5000), np.ones(5000, bool), False)
    cells, edges = geometry.split(
        shingle_sets, region, shingle_sets.take(np.arange(4)), JoinConfig()
    )
    assert sum(cell.pairs() for cell in cells) == 0
    assert set(find_connected_components(range(5000), edges.tolist()).values()) == {0}


def test_groups_match_brute_force_when_regions_are_split_across_tasks(
    spark, corpus, monkeypatch
):
    split_calls, original_split = [], regions._split
    monkeypatch.setattr(
        regions,
        "_split",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    groups = find_near_duplicate_groups(
        table(spark, corpus), JoinConfig(**SMALL_TASK_OPTIONS)
    )
    assert rows_of(
        groups, "doc_id", "n_shingles", "component_id"
    ) == compute_expected_groups(corpus)
    assert len(split_calls) > 1


def test_pairs_and_membership_match_brute_force(spark, corpus):
    sets = {doc_id: get_shingles(text) for doc_id, text in corpus}
    representatives = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    pairs, membership = find_similar_pairs(
        table(spark, corpus), JoinConfig(**SMALL_TASK_OPTIONS)
    )
    assert rows_of(pairs) == find_pairs_brute_force(
        {doc_id: shingles for shingles, doc_id in representatives.items()}
    )
    assert rows_of(membership, "doc_id", "representative_id") == [
        (doc_id, representatives.get(shingles, doc_id))
        for doc_id, shingles in sorted(sets.items())
    ]


def test_sample_components_match_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert rows_of(
        near_duplicate_components(spark, sample_dir)
    ) == compute_expected_groups(docs)


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = make_edge_case_documents()[4][1]
    rows = [
        *make_edge_case_documents(),
        (9100, replace_random_words(Random(11), long_text, 500)),
        (9101, ""),
    ]
    docs = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows_of(deduplicated_df, "doc_id")] == [
        None,
        None,
        -7,
        *range(9000, 9007),
        9101,
    ]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0
