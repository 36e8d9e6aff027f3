"""Entity resolution for address variants that refer to the same building.

Each address is normalized independently, and misspelled street names are matched to corrections
with an equi-join, which avoids pairwise address comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from emberlake.functions.addresses import (
    CARDINAL_DIRECTIONS,
    STREET_TYPES,
    normalize_address,
)
from emberlake.functions.sql import literal_list
from emberlake.operators.groups import grid_join, with_group_totals
from emberlake.storage.scratch import ScratchSpace, materialize

# Shorter names that differ by a letter, such as Elm and Elms, are usually different streets.
_NAME_WORDS = (
    r"array_except(regexp_extract_all(place, r'\b([A-Z]{4,40})\b'), "
    f"array({literal_list([*STREET_TYPES, *CARDINAL_DIRECTIONS.values()])}))"
)
_MIN_CORRECTION_LENGTH = 5
# If the corrected address is not in the data, a name is only treated as a typo when its
# replacement occurs in at least this many times as many places.
_WIDER = 3


def resolve_addresses(incidents: DataFrame) -> DataFrame:
    """Return one row per raw `address`, with its normalized `place` and counts for both.

    `place` is null if the address cannot be resolved. `spellings` and `place_incidents` count the
    raw addresses and incidents per place. No fuzzy matching is applied.
    """
    resolved = materialize(
        _count_by_address(incidents).withColumnRenamed("rows", "incident_count")
    )
    totals = {
        "spellings": (F.sum, lit(1)),
        "place_incidents": (F.sum, "incident_count"),
    }
    return with_group_totals(
        resolved, ["place"], totals, spread_by="address"
    ).selectExpr(
        "address",
        "nullif(place, '') AS place",
        "incident_count",
        "spellings",
        "place_incidents",
    )


def match_callouts(callouts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Match each manually logged call-out to a `place`, with `place_callouts` and `place_incidents`.

    Street names with one deletion, insertion, substitution or transposition are fixed and flagged
    as `corrected`. Names in incident addresses are treated as correct, and numbers, street types
    and directions are never changed. Call-outs whose address cannot be resolved get nulls.
    """
    with ScratchSpace(callouts.sparkSession) as scratch:
        addresses = scratch.save(_count_by_address(callouts))
        combined = addresses.selectExpr(
            "place", "rows AS callouts", "0L AS incidents"
        ).union(_count_by_address(incidents).selectExpr("place", "0L", "rows"))
        places = scratch.save(
            _sum_counts(combined.filter("place != ''").groupBy("place"))
        )
        resolved = places.join(
            _find_spelling_corrections(places, scratch), "place", "left"
        )
        resolved = scratch.save(
            resolved.withColumn("meant", coalesce("meant", "place"))
        )
        totals = _sum_counts(resolved.groupBy("meant")).toDF(
            "meant", "place_callouts", "place_incidents"
        )
        place_lookup = scratch.save(
            resolved.select("place", "meant").join(totals, "meant")
        )
        by_address = scratch.save(
            grid_join(addresses, place_lookup, ["place"], scratch)
        )
        matched = grid_join(
            callouts.select("callout_id", "address"), by_address, ["address"], scratch
        )
        count_cols = totals.columns[1:]
        result = matched.selectExpr(
            "callout_id", "meant place", "meant != place corrected", *count_cols
        )
        return callouts.select("callout_id").join(
            materialize(result), "callout_id", "left"
        )


def _count_by_address(df: DataFrame) -> DataFrame:
    """Count `rows` per distinct non-null `address` and add its normalized `place`."""
    counts = (
        df.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(expr("count(*) AS rows"))
    )
    return counts.selectExpr(
        "*", f"explode(array({normalize_address('address')})) AS place"
    )


def _sum_counts(grouped) -> DataFrame:
    return grouped.agg(
        expr("sum(callouts) AS callouts"), expr("sum(incidents) AS incidents")
    )


def _find_spelling_corrections(places: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each misspelled `place` to `meant`, its most frequent candidate at edit distance 1."""
    tokens = places.selectExpr("place", "incidents", f"explode({_NAME_WORDS}) AS word")
    vocab = tokens.groupBy("word").agg(
        expr("count(*) AS spread"), expr("any(incidents > 0) known")
    )
    matches = scratch.save(_find_single_edit_matches(scratch.save(vocab)))
    replace_expr = (
        "trim(replace(' ' || place || ' ', ' ' || word || ' ', ' ' || name || ' '))"
    )
    canonical_expr = (
        f"array_join(array_sort(split({replace_expr}, ' & ')), ' & ') AS meant"
    )
    candidates = grid_join(
        tokens.drop("incidents"), matches, ["word"], scratch
    ).selectExpr("*", canonical_expr)
    counts = places.selectExpr("place AS meant", "callouts + incidents AS rows")
    eligible = candidates.join(counts, "meant", "left").filter(
        "rows IS NOT NULL OR is_far_wider"
    )
    return eligible.groupBy("place").agg(
        expr("max(struct(rows, name_spread, meant)).meant meant")
    )


def _find_single_edit_matches(vocab: DataFrame) -> DataFrame:
    """Pair each unknown `word` with every more frequent `name` at edit distance 1.

    A known name also qualifies if it is equally frequent. Matching words are equal after deleting
    at most one letter from each (symmetric delete), which gives the join key. The number of words
    per key is bounded by word length times alphabet size, which limits join skew.
    """
    delete_char = "at -> concat(left(word, at), substr(word, at + 2))"
    key_expr = f"explode(array_distinct(transform(sequence(0, length(word)), {delete_char}))) AS key"
    keyed = vocab.selectExpr("*", key_expr)
    candidates = keyed.filter(f"length(word) >= {_MIN_CORRECTION_LENGTH}")
    candidates = candidates.selectExpr(
        "key", "word AS name", "spread AS name_spread", "known AS name_known"
    )
    is_transposed = (
        "at -> overlay(word PLACING reverse(substr(word, at, 2)) FROM at) = name"
    )
    return (
        keyed.filter("NOT known")
        .join(candidates, "key")
        .filter("name_spread + int(name_known) > spread")
        .filter(
            f"levenshtein(word, name) = 1 OR exists(sequence(1, length(word) - 1), {is_transposed})"
        )
        .selectExpr(
            "word",
            "name",
            "name_spread",
            f"name_spread >= {_WIDER} * spread is_far_wider",
        )
        .distinct()
    )
