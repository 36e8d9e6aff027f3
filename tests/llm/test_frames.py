from collections import Counter

import pytest

from emberlake.llm.frames import stratified_sample, lookup, salted_join
from tests.llm.corpus import table
from tests.support import rows_of


@pytest.mark.parametrize("join", [lookup, salted_join])
def test_lookup_and_salted_join_agree_on_skewed_keys(spark, join):
    keys = ["hot"] * 200 + [None, "cold", "unknown"]
    skewed_df = table(spark, list(enumerate(keys)), "id long, key string")
    values = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    joined_df = join(
        skewed_df,
        table(spark, list(values.items()), "key string, value long"),
        "key",
        "id",
        "left",
    )
    assert rows_of(joined_df) == [
        (n, key, values.get(key)) for n, key in enumerate(keys)
    ]


def test_stratified_sample_respects_limit_and_preserves_small_strata(spark):
    rows = [(n, "large" if n > 9 else "small", str(n)) for n in range(3000)] + [
        (1, "small", "1")
    ] * 5
    sample = stratified_sample(
        table(spark, rows, "doc_id long, stratum string, text string"), 100
    )
    counts = Counter(row.stratum for row in sample.collect())
    assert counts["small"] == 10 and 70 < counts["large"] <= 90
