"""Detect benchmark contamination in training text using spaced seeds, tolerating word substitutions.

A mask such as 1111011 hashes the words at its 1 positions and ignores those at its 0 positions. Each
mask is applied at every word of the benchmark and the corpus, and the two are joined on the hash.
Each hit aligns a document with an item and is verified by comparing the surrounding words. Only
built-in Spark functions are used, and the corpus is scanned once without being shuffled.

A hot seed occurs at many positions in the benchmark, as in a shared prompt or a run of zeros. Its
hits are deferred: they are deduplicated per document, then distributed across tasks to be verified.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, min_by, size, struct

from emberlake.functions.sql import evaluate_once, literal
from emberlake.llm.frames import document_key, salted_join
from emberlake.operators.groups import (
    BROADCAST_BYTES,
    broadcast_if_small,
    fits_broadcast,
    grid_join,
)
from emberlake.storage.scratch import ScratchSpace, materialize

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Split long texts into overlapping blocks so that per-word rows don't each carry the full text.
_BLOCK_WORDS = 512
# Maximum number of 64-bit blocks in the Bloom filter used for large benchmarks.
_BLOOM_FILTER_BLOCKS = 1 << 22
# The task that finds a hit verifies it against at most this many benchmark positions.
_POSITIONS_PER_HIT = 4


@dataclass(frozen=True)
class SeedRule:
    """Criteria for overlap between a document and a benchmark item, and the masks that detect it.

    They overlap if `matches` out of `window` consecutive words match in some alignment. Items shorter
    than the window require the same fraction, rounded up. Items under `shortest_item` words are too
    generic to count within a longer text, and only overlap texts with exactly the same word sequence.

    The defaults extend the standard 13-gram rule to allow four substitutions, and the default masks
    detect every such overlap. Short items have fewer positions where `masks` fit, so they also use
    as many of the `short_masks`, in order, as needed.
    """

    masks: tuple[str, ...] = ("1111011", "1100010111", "11010001101", "1100001000111")
    window: int = 17
    matches: int = 13
    shortest_item: int = 8
    short_masks: tuple[str, ...] = ("110111", "110100011", "111001", "10111")

    def __post_init__(self) -> None:
        if not 0 < self.shortest_item <= self.matches <= self.window <= 32:
            raise ValueError("need 0 < shortest_item <= matches <= window <= 32")
        for mask in self.all_masks:
            if (
                set(mask) - set("01")
                or mask != mask.strip("0")
                or not 0 < len(mask) <= self.window
            ):
                raise ValueError(
                    f"mask {mask!r} must fit the window, and start and end with a 1"
                )

    @property
    def all_masks(self) -> tuple[str, ...]:
        """All `masks`, followed by the `short_masks` that are shorter than the window."""
        return (
            *self.masks,
            *(mask for mask in self.short_masks if len(mask) < self.window),
        )

    @cached_property
    def margin(self) -> int:
        """Maximum word offset of a hit within a window. At least 1, to detect the start of a text."""
        return max(1, *(n - min(map(len, self.masks_for(n))) for n in self._lengths))

    def needed(self, num_words: int) -> int:
        """Return the number of matching words required for an item of the given length."""
        if num_words < self.shortest_item:
            return num_words
        return math.ceil(min(num_words, self.window) * self.matches / self.window)

    def masks_for(self, num_words: int) -> tuple[str, ...]:
        """Return the prefix of `all_masks` used to seed an item of the given length."""
        if not self.shortest_item <= num_words < self.window:
            return self.masks
        prefixes = (
            self.all_masks[:count]
            for count in range(len(self.masks), len(self.all_masks))
        )
        return next(
            (masks for masks in prefixes if self._always_hit(masks, num_words)),
            self.all_masks,
        )

    def is_lossless(self) -> bool:
        """Return whether the masks detect every overlap, regardless of substitution positions."""
        return all(
            self._always_hit(self.masks_for(num_words), num_words)
            for num_words in self._lengths
        )

    @property
    def _lengths(self) -> range:
        return range(self.shortest_item, self.window + 1)

    def _always_hit(self, masks: tuple[str, ...], num_words: int) -> bool:
        bitmasks = [
            int(mask, 2) << shift
            for mask in masks
            for shift in range(num_words - len(mask) + 1)
        ]
        return not _can_break_all_masks(bitmasks, num_words - self.needed(num_words))


def _can_break_all_masks(bitmasks: list[int], max_mismatches: int) -> bool:
    """Return whether up to `max_mismatches` substitutions can cover a set bit of every bitmask."""
    if not bitmasks or not max_mismatches:
        return not bitmasks
    bits = (1 << i for i in range(bitmasks[0].bit_length()) if bitmasks[0] >> i & 1)
    return any(
        _can_break_all_masks([m for m in bitmasks if not m & bit], max_mismatches - 1)
        for bit in bits
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: SeedRule = SeedRule(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item.

    `docs` requires `doc_id` and `text`, and `benchmark` requires `item_id` and `text`; other columns
    are ignored. Words are lowercased runs of letters and digits. Returns the document's `key`
    (`doc_id` and `text_hash`), `item_id`, the `matched_words` count of the best window, and the
    zero-based document positions of the `first_word` and `last_word` that match the item.

    Texts without words never match. Duplicate documents are reported once, and items with identical
    words are reported under their smallest ID. Benchmark seeds are broadcast if they fit within
    `broadcast_bytes`; otherwise a fixed-size Bloom filter is broadcast and its hits are shuffled.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        item_seeds = scratch.save(_generate_item_seeds(benchmark, rule))
        # When seeding the corpus, skip masks that no benchmark item uses.
        masks = rule.all_masks[: (item_seeds.agg(F.max("mask")).first()[0] or 0) + 1]
        item_seeds = item_seeds.drop("mask")
        seed_counts = item_seeds.groupBy("seed").count()
        hot_seeds = scratch.save(
            seed_counts.filter(col("count") > _POSITIONS_PER_HIT).select("seed")
        )
        # Collapse each hot seed to a single row with null item columns.
        seed_index = scratch.save(
            item_seeds.join(hot_seeds, "seed", "left_anti").unionByName(hot_seeds, True)
        )
        tokenized_docs = docs.select(document_key().alias("key"), _words())
        doc_seeds = _generate_seeds(tokenized_docs, masks, rule).drop("mask")
        if fits_broadcast(seed_index, broadcast_bytes):
            hits = _trim_to_context(doc_seeds.join(broadcast(seed_index), "seed"), rule)
        else:
            candidates = scratch.save(
                _trim_to_context(_apply_bloom_filter(doc_seeds, seed_index), rule)
            )
            hits = salted_join(candidates, seed_index, "seed", spread_by="key")
        start = col("position") - rule.margin
        overlaps = _verify_hits(
            hits.withColumns({"first_word": start, "last_word": start}), rule
        )

        if not hot_seeds.isEmpty():
            overlaps = scratch.save(overlaps)
            deferred = overlaps.filter("put_off IS NOT NULL")
            deferred = deferred.select("key", "put_off.*", "first_word", "last_word")
            hot_hits = grid_join(
                deferred,
                item_seeds.join(hot_seeds, "seed", "left_semi"),
                ["seed"],
                scratch,
            )
            overlaps = _merge_overlaps(
                overlaps.filter("put_off IS NULL").unionByName(
                    _verify_hits(hot_hits, rule)
                )
            )
        return materialize(overlaps.drop("put_off"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the overlapping item count `n_items` for each row.

    Also includes the best overlap's columns, null for clean rows. Ties go to the smallest item ID.
    """
    details = struct("item_id", "matched_words", "first_word", "last_word")
    best_overlap = min_by(details, struct(-col("matched_words"), "item_id"))
    doc_overlaps = find_overlaps(docs, benchmark, rule).groupBy("key")
    doc_overlaps = doc_overlaps.agg(
        F.count("*").alias("n_items"), best_overlap.alias("best")
    )
    joined = docs.select(document_key().alias("key")).join(
        broadcast_if_small(doc_overlaps), "key", "left"
    )
    return joined.selectExpr(
        "key.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Drop rows that overlap any benchmark item and return the rest unchanged."""
    contaminated_keys = find_overlaps(docs, benchmark, rule).select("key").distinct()
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def _words() -> Column:
    words = f"regexp_extract_all(lower(coalesce(text, '')), {literal(WORD_PATTERN)}, 0)"
    return expr(evaluate_once(f"transform({words}, word -> xxhash64(word))")).alias(
        "words"
    )


def _generate_seeds(
    texts: DataFrame, masks: tuple[str, ...], rule: SeedRule
) -> DataFrame:
    """Generate a row per word and `mask`, with its `seed`, `span` and word `position` in the text.

    The word is at index `at` of `block`, which holds the surrounding words (null outside the text).
    """
    passthrough_cols = [name for name in texts.columns if name != "words"]
    starts = f"sequence(0, greatest(size(words) - 1, 0), {_BLOCK_WORDS})"
    lookback = f"least(start, {rule.margin})"
    block = (
        f"concat(array_repeat(bigint(NULL), {rule.margin} - {lookback}),"
        f" slice(words, start - {lookback} + 1, {lookback} + {_BLOCK_WORDS + rule.window}))"
    )
    fields = (
        f"start, least(size(words) - start, {_BLOCK_WORDS}) AS length, {block} AS block"
    )
    hashes = []
    for mask_index, mask in enumerate(masks):
        seed_words = (
            f"get(block, at + {offset})"
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        hashes.append(f"xxhash64({mask_index}, {', '.join(seed_words)})")
    spans = ", ".join(str(len(mask)) for mask in masks)
    return (
        texts.selectExpr(
            *passthrough_cols,
            f"inline_outer(transform({starts}, start -> struct({fields})))",
        )
        .filter("length > 0")
        .selectExpr(
            "*", f"explode(sequence({rule.margin}, {rule.margin} + length - 1)) AS at"
        )
        .selectExpr("*", f"posexplode(array({', '.join(hashes)})) AS (mask, seed)")
        .selectExpr(
            *passthrough_cols,
            "mask",
            "seed",
            f"array({spans})[mask] AS span",
            f"start + at - {rule.margin} AS position",
            "block",
            "at",
        )
    )


def _trim_to_context(seeds: DataFrame, rule: SeedRule) -> DataFrame:
    """Trim each seed's block to the words that can fall in the same window as the seed."""
    context = f"slice(block, at - {rule.margin} + 1, {rule.margin + rule.window})"
    return seeds.withColumn("context", expr(context)).drop("block", "at")


def _generate_item_seeds(benchmark: DataFrame, rule: SeedRule) -> DataFrame:
    """Generate item seeds. Exact-match (`whole`) items need only their first, even if truncated."""

    def build_length_lookup(value_fn: Callable[[int], int]) -> str:
        values = ", ".join(
            str(value_fn(num_words)) for num_words in range(rule.window + 1)
        )
        return f"array({values})[least(item_words, {rule.window})]"

    items = (
        benchmark.select("item_id", _words())
        .filter(size("words") > 0)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_words", size("words"))
        .withColumn("whole", col("item_words") < rule.shortest_item)
    )
    mask_count = build_length_lookup(lambda num_words: len(rule.masks_for(num_words)))
    is_valid_seed = f"mask < {mask_count} AND position + span <= item_words"
    seeds = _trim_to_context(_generate_seeds(items, rule.all_masks, rule), rule)
    seeds = seeds.filter(f"if(whole, mask = 0 AND position = 0, {is_valid_seed})")
    required_matches = f"{build_length_lookup(rule.needed)} AS needed"
    return seeds.selectExpr(
        "mask", "seed", "item_id", "context AS item_context", "whole", required_matches
    ).distinct()


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Filter `doc_seeds` through a blocked Bloom filter of `item_seeds`, with no false negatives."""
    block_index = expr(f"pmod(seed, {_BLOOM_FILTER_BLOCKS})").alias("cell")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = item_seeds.groupBy(block_index).agg(bit_or(bits).alias("set_bits"))
    probed = doc_seeds.select("*", block_index).join(broadcast(bloom_filter), "cell")
    return probed.filter(col("set_bits").bitwiseAND(bits) == bits).drop(
        "cell", "set_bits"
    )


def _verify_hits(hits: DataFrame, rule: SeedRule) -> DataFrame:
    """Verify hits by building a bitmap of matching context words and counting set bits per window.

    A hit represents identical contexts with start positions from `first_word` to `last_word`. Hits
    without an item pass through unverified, with their seed and context stored in `put_off`.

    Higher-order array functions keep this check out of the codegen loop over all seeds. Unrolling
    it makes that loop too large for the JVM to compile.
    """
    match_flags = "zip_with(context, item_context, (own, its) -> if(own = its, 1L, 0L))"
    match_bitmap = (
        f"aggregate(reverse({match_flags}), 0L, (bits, bit) -> 2 * bits + bit)"
    )
    window_bits = f"(agreement & shiftleft({(1 << rule.window) - 1}L, at))"
    windows = (
        f"transform(sequence(0, {rule.margin}), "
        f"at -> struct(bit_count({window_bits}) AS words, {window_bits} AS bits))"
    )
    first_match_offset = "bit_count((best.bits & -best.bits) - 1)"
    last_match_offset = "length(bin(best.bits)) - 1"
    return _merge_overlaps(
        hits.withColumn("agreement", expr(evaluate_once(match_bitmap)))
        .withColumn("best", expr(evaluate_once(f"array_max({windows})")))
        .filter(
            "needed IS NULL OR if(whole, context = item_context, best.words >= needed)"
        )
        .selectExpr(
            "key",
            "item_id",
            "if(needed IS NULL, struct(seed, context), NULL) AS put_off",
            "best.words AS matched_words",
            f"first_word + coalesce({first_match_offset}, 0) AS first_word",
            f"last_word + coalesce({last_match_offset}, 0) AS last_word",
        )
    )


def _merge_overlaps(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy("key", "item_id", "put_off").agg(
        F.max("matched_words").alias("matched_words"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )
