import re
from itertools import combinations
from random import Random

import pytest

from emberlake.llm.decontamination import (
    SeedRule,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)
from emberlake.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import sort_rows, read_rows, rows_of

ITEM_SCHEMA = "item_id long, text string"


def count_best_window_matches(document: list[str], item: list[str]) -> int:
    """Return the maximum number of matching words in a 17-word window, over all alignments."""
    best = 0
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= shift + i < len(document) and document[shift + i] == w
            for i, w in enumerate(item)
        ]
        if sum(matches) > best:
            best = max(best, *(sum(matches[i : i + 17]) for i in range(len(item))))
    return best


def compute_expected_overlap(document: list[str], item: list[str]) -> int:
    """Return the best window's match count if it meets the overlap threshold, otherwise 0."""
    if len(item) < 8:
        return len(item) if document == item else 0
    matched = count_best_window_matches(document, item)
    return matched if 17 * matched >= 13 * min(len(item), 17) else 0


def test_default_seed_masks_are_lossless():
    assert SeedRule().is_lossless()
    assert not SeedRule(masks=("111111",)).is_lossless()
    assert not SeedRule(short_masks=()).is_lossless()
    with pytest.raises(ValueError):
        SeedRule(masks=("0110",))


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0], ids=["broadcast", "shuffled"])
def test_overlaps_match_brute_force(spark, broadcast_bytes):
    rng = Random(4)
    items = [
        (n, random_text(rng, length))
        for n, length in enumerate((7, 8, 12, 13, 17, 20, 30, 45))
    ]
    docs = []
    for n in range(160):
        passage = rng.choice(items)[1].split()[rng.choice((0, 0, 3)) :]
        passage = replace_random_words(
            rng, " ".join(passage), rng.choice((0, 1, 4, 5)) * len(passage) // 15
        )
        prefix = random_text(rng, rng.choice((0, 1, 30, 500)))
        docs.append((n, f"{prefix} {passage} {random_text(rng, rng.choice((0, 5)))}"))
    expected = [
        (doc_id, item_id, matched)
        for doc_id, text in docs
        for item_id, item in items
        if (matched := compute_expected_overlap(text.split(), item.split()))
    ]
    overlaps = find_overlaps(
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        SeedRule(),
        broadcast_bytes,
    )
    assert 30 < len(expected) < 130
    assert rows_of(overlaps, "key.doc_id", "item_id", "matched_words") == expected


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0], ids=["broadcast", "shuffled"])
def test_high_frequency_seeds_do_not_miss_overlaps(spark, broadcast_bytes):
    rng = Random(6)
    prompt = random_text(rng, 11)

    def random_digits(count: int) -> str:
        return " ".join(rng.choices("012", k=count))

    items = [(n, f"{prompt} {random_text(rng, 12)}") for n in range(70)]
    items += [(100, random_digits(400)), (101, "0 " * 30), (102, "0 1 " * 30)]
    texts = [
        prompt,
        random_text(rng, 40),
        "0 0 0 0 0 0 0 1 " * 9,
        "0 1 " * 6,
        "0 1 " * 300,
    ]
    texts += [
        replace_random_words(rng, rng.choice(items[:70])[1], n) for n in range(12)
    ]
    docs = list(enumerate([*texts, *(random_digits(40) for _ in range(6))]))
    expected = [
        (doc_id, item_id, matched)
        for doc_id, text in docs
        for item_id, item in items
        if (matched := count_best_window_matches(text.split(), item.split())) >= 13
    ]
    overlaps = find_overlaps(
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        SeedRule(),
        broadcast_bytes,
    )
    assert len(expected) > 8
    assert rows_of(overlaps, "key.doc_id", "item_id", "matched_words") == expected


def test_short_items_match_with_substitutions_at_any_position(spark):
    # Synthetic data: copies with every combination of substitutions at the limit and one over it.
    max_substitutions = {8: 1, 9: 2, 10: 2, 11: 2, 12: 2, 13: 3, 14: 3, 15: 3, 16: 3}
    items, docs, expected = [], [], []
    for length, limit in max_substitutions.items():
        item = [f"w{length}x{i}" for i in range(length)]
        items.append((length, " ".join(item)))
        for substituted in (*combinations(item, limit), *combinations(item, limit + 1)):
            if len(substituted) == limit:
                expected.append((len(docs), length, length - limit))
            variant = " ".join(
                "other" if word in substituted else word for word in item
            )
            docs.append((len(docs), f"it says {variant} and ends"))
    overlaps = find_overlaps(table(spark, docs), table(spark, items, ITEM_SCHEMA))
    assert rows_of(overlaps, "key.doc_id", "item_id", "matched_words") == expected


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0], ids=["broadcast", "shuffled"])
def test_very_short_items_require_full_text_match(spark, broadcast_bytes):
    # Synthetic data. The arithmetic items differ only in a masked-out word, so they share one seed.
    items = [(1, "Paris"), (2, "name the longest river"), (3, "?!")]
    items += [(10 + n, f"how much is exactly {n} plus one") for n in range(6)]
    texts = [
        "paris.",
        "Name the LONGEST river!",
        "how much is exactly 2 plus one",
        "?!",
        "",
    ]
    texts += [
        "in Paris",
        "name the longest river now",
        "name the longest",
        "name the widest river",
    ]
    texts += ["how much is exactly 9 plus one", "how much is exactly 2 plus one then"]
    docs = table(spark, list(enumerate(texts)))
    overlaps = find_overlaps(
        docs, table(spark, items, ITEM_SCHEMA), SeedRule(), broadcast_bytes
    )
    assert rows_of(
        overlaps, "key.doc_id", "item_id", "matched_words", "first_word", "last_word"
    ) == [
        (0, 1, 1, 0, 0),
        (1, 2, 4, 0, 3),
        (2, 12, 7, 0, 6),
    ]


def test_overlap_spans_entire_run_of_repeated_word(spark):
    docs = table(spark, [(1, "a table of " + "0 " * 200_000 + "ends here")])
    flags_df = flag_contaminated(docs, table(spark, [(7, "0 " * 5000)], ITEM_SCHEMA))
    assert rows_of(flags_df) == [(1, True, 1, 7, 17, 3, 200_002)]


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark):
    item = " ".join(f"term{n}" for n in range(20))
    leak = (
        1,
        "So, it says: "
        + item.upper().replace(" ", ",\n").replace("TERM5", "five")
        + ".",
    )
    large_offset_leak = (None, "filler " * 70_000 + item)
    docs = with_clashing_columns(
        table(spark, [*make_edge_case_documents(), leak, leak, large_offset_leak])
    )
    items = [(4, item), (3, item), (3, item), (5, None), (6, ""), (None, "too short")]
    benchmark = with_clashing_columns(table(spark, items, ITEM_SCHEMA))
    flags_df = flag_contaminated(docs, benchmark)
    assert flags_df.count() == len(make_edge_case_documents()) + 3
    assert rows_of(flags_df.filter("contaminated")) == [
        (None, True, 1, 3, 17, 70_000, 70_019),
        *[(1, True, 1, 3, 16, 3, 22)] * 2,
    ]
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id", "text", "lang", "source") == sort_rows(
        make_edge_case_documents()
    )


def test_handles_empty_tables(spark):
    text = random_text(Random(5), 20)
    assert (
        decontaminate(table(spark, [(1, text)]), table(spark, [], ITEM_SCHEMA)).count()
        == 1
    )
    assert (
        flag_contaminated(
            table(spark, []), table(spark, [(1, text)], ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    )
    contaminated_df = benchmark_contamination(spark, sample_dir).filter("contaminated")
    assert expected and rows_of(contaminated_df, "doc_id") == expected
