"""A distributed Bloom filter stored as a DataFrame, so building and probing scale past one machine.

Each key hashes to one 4 KB shard and sets a few of its bits. Keys are probed by joining on the
shard number. With 12 bits per key, the false positive rate is about 0.3%.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from emberlake.functions.sql import quoted

BITS_PER_KEY = 12
_SHARD_BITS = 32_768
_NUM_HASHES = 8
# Maximum number of 64-bit cells in a broadcast filter, regardless of input size.
_BROADCAST_CELLS = 1 << 21


@dataclass(frozen=True)
class BloomTable:
    """A sharded Bloom filter: its `shard, bits` rows and the shard count used to hash keys."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> Self:
        """Build a Bloom filter from a key column."""
        shard_count = max(1, math.ceil(df.count() * BITS_PER_KEY / _SHARD_BITS))
        hashes = df.selectExpr(*_shard_exprs(key, shard_count))
        # Shuffle hashes rather than partial filters: at scale a task sees each shard about once,
        # so partial aggregation would shuffle 4 KB per key.
        shards = (
            hashes.repartition("shard")
            .selectExpr(
                "shard",
                f"explode(array({', '.join(_bit_position_exprs())})) AS position",
            )
            .groupBy("shard")
            .agg(expr("bitmap_construct_agg(position) AS bits"))
        )
        return cls(shards, shard_count)

    def probe(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Add a membership flag for `key`, with rare false positives and no false negatives."""
        all_bits_set = " AND ".join(
            f"getbit(int(conv(hex(substr(bits, int({position} DIV 8) + 1, 1)), 16, 10)), "
            f"int({position} % 8)) = 1"
            for position in _bit_position_exprs()
        )
        sharded = df.selectExpr("*", *_shard_exprs(key, self.shard_count))
        return sharded.join(self.shards, "shard", "left").selectExpr(
            *map(quoted, df.columns),
            f"coalesce({all_bits_set}, false) AS {quoted(output_column)}",
        )


def _shard_exprs(key: str, shard_count: int) -> list[str]:
    key_hash = f"xxhash64({quoted(key)})"
    return [f"{key_hash} AS key_hash", f"pmod({key_hash}, {shard_count}L) AS shard"]


def _bit_position_exprs() -> list[str]:
    return [
        f"pmod(xxhash64(key_hash, {salt}), {_SHARD_BITS})"
        for salt in range(_NUM_HASHES)
    ]


def prefilter_by_hash(df: DataFrame, lookup: DataFrame, hash_expr: Column) -> DataFrame:
    """Return rows whose 64-bit hash may occur in `lookup`, without shuffling `df`.

    Broadcasts a fixed-size Bloom filter, so there are no false negatives. The false positive rate
    is about 1% at ten million lookup hashes and rises beyond that.
    """
    first, second, third = (
        expr(f"shiftleft(1L, int(_hash >> {shift} & 63))") for shift in (40, 46, 52)
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)

    def with_hash_and_cell(input_df: DataFrame) -> DataFrame:
        cell = pmod("_hash", lit(_BROADCAST_CELLS))
        return input_df.withColumn("_hash", hash_expr).withColumn("_cell", cell)

    cells = with_hash_and_cell(lookup).groupBy("_cell").agg(bit_or(mask).alias("_bits"))
    probed = with_hash_and_cell(df).join(broadcast(cells), "_cell")
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).drop(
        "_hash", "_cell", "_bits"
    )
