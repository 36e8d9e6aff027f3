"""Byte-balanced sharding based on fixed virtual slots.

A document's id always hashes to the same slot. A small, versioned map assigns slots to shards, so
rebalancing or changing the shard count updates the map and moves only the reassigned slots.
Documents are processed with built-in Spark functions; only per-slot totals are collected.
"""

import json
from bisect import bisect, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from emberlake.session import create_small_df
from emberlake.storage import files

NUM_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 8
# Shards are balanced when their sizes differ by at most this fraction of the mean size.
BALANCE_TOLERANCE = 1e-4

_ASSIGNMENT_COLUMNS = ("size", "virtual_slot", "shard", "position", "map_version")


class SlotLoads(NamedTuple):
    """The byte size and row count of each slot."""

    sizes: list[int]
    rows: list[int]


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map: `owners[slot]` is the slot's shard."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def initial(cls, shards: int, slots: int = NUM_SLOTS) -> Self:
        """Create version 1, assigning slots to shards round-robin."""
        _validate_shard_count(shards, slots)
        return cls(1, shards, tuple(slot % shards for slot in range(slots)))

    def rebalanced(
        self,
        slot_bytes: Sequence[int],
        shards: int | None = None,
        tolerance: float = BALANCE_TOLERANCE,
    ) -> Self:
        """Return a rebalanced map with the next version number, or `self` if nothing changes.

        Slots from removed shards go to the least-loaded shards. Slots are then moved, or failing that
        swapped, from larger to smaller shards while this reduces a size gap above the tolerance.
        """
        shards = self.shards if shards is None else shards
        _validate_shard_count(shards, len(self.owners))
        balancer = _ShardBalancer(shards)
        slots = [_Slot(size, number) for number, size in enumerate(slot_bytes)]
        for slot, owner in zip(slots, self.owners, strict=True):
            if owner < shards:
                balancer.add(owner, slot)
        for slot in sorted(
            (s for s in slots if self.owners[s.number] >= shards), reverse=True
        ):
            balancer.add(balancer.lightest_first()[0], slot)
        allowed_gap = tolerance * sum(slot_bytes) / shards
        while balancer.narrow_a_gap(allowed_gap):
            pass
        owners = balancer.owners()
        unchanged = (shards, owners) == (self.shards, self.owners)
        return self if unchanged else ShardMap(self.version + 1, shards, owners)

    def moved_slots(self, previous: Self) -> list[int]:
        """Return the slots assigned to a different shard than in a previous version."""
        pairs = enumerate(zip(self.owners, previous.owners, strict=True))
        return [
            slot for slot, (new_shard, old_shard) in pairs if new_shard != old_shard
        ]


class ShardMapStore:
    """A directory holding every version of one shard map. Versions are immutable once written."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        names = files.list_names(self._spark, self._folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def load(self, version: int) -> ShardMap:
        """Load the given version of the shard map."""
        stored = json.loads(files.read_text(self._spark, self._path(version)))
        return ShardMap(stored["version"], stored["shards"], tuple(stored["owners"]))

    def save(self, shard_map: ShardMap) -> ShardMap:
        """Write a new version. Raises FileExistsError if another job has already written it."""
        files.create_text_file(
            self._spark, self._path(shard_map.version), json.dumps(asdict(shard_map))
        )
        return shard_map

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"


def shard_documents(
    docs: DataFrame, store: ShardMapStore, shards: int, slots: int = NUM_SLOTS
) -> DataFrame:
    """Rebalance the store's latest map for `docs`, save it if it changed, and assign shards.

    `slots` only applies when the store is empty. All rows and columns are kept, with these added:

    - `size`: the UTF-8 byte length of `text` (0 if null), plus 8;
    - `virtual_slot` and `shard`: determined by the id, or by the text if the id is null;
    - `position`: a consecutive 0-based index within the shard, unique even for duplicate rows;
    - `map_version`.

    Input columns with these names are replaced. An empty table leaves the map unchanged.
    """
    versions = store.versions()
    current_map = (
        store.load(versions[-1])
        if versions
        else store.save(ShardMap.initial(shards, slots))
    )
    loads = compute_slot_loads(docs, len(current_map.owners))
    balanced_map = current_map.rebalanced(loads.sizes, shards)
    if balanced_map is not current_map:
        store.save(balanced_map)
    return assign_shards(docs, balanced_map, loads)


def compute_slot_loads(docs: DataFrame, slots: int = NUM_SLOTS) -> SlotLoads:
    """Compute the total bytes and row count of each slot."""
    totals = docs.groupBy(_virtual_slot(slots)).agg(F.sum(_record_size()), count("*"))
    loads = SlotLoads([0] * slots, [0] * slots)
    for slot, size, row_count in totals.collect():
        loads.sizes[slot], loads.rows[slot] = size, row_count
    return loads


def assign_shards(docs: DataFrame, shard_map: ShardMap, loads: SlotLoads) -> DataFrame:
    """Assign shards using any version of a map. `loads` must be computed from the same `docs`.

    A shard is a concatenation of its slots, so the row-number window is per slot, never per shard.
    """
    shard_offsets, layout = [0] * shard_map.shards, []
    for slot, shard in enumerate(shard_map.owners):
        layout.append(
            {"virtual_slot": slot, "shard": shard, "start": shard_offsets[shard]}
        )
        shard_offsets[shard] += loads.rows[slot]
    slot_offsets = create_small_df(
        docs.sparkSession, layout, "virtual_slot int, shard int, start bigint"
    )
    docs_with_slots = docs.drop(*_ASSIGNMENT_COLUMNS).select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _record_size().alias("size"),
        _virtual_slot(len(layout)).alias("virtual_slot"),
    )
    slot_window = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_hash")
    return (
        docs_with_slots.join(broadcast(slot_offsets), "virtual_slot")
        .withColumn("position", col("start") + row_number().over(slot_window) - 1)
        .withColumn("map_version", lit(shard_map.version))
        .select("row.*", *_ASSIGNMENT_COLUMNS)
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard and sorted by position."""
    partitioned = sharded_docs.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def _record_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def _virtual_slot(slots: int) -> Column:
    # Hash the id as a string, so that a document keeps its slot if the id type is widened.
    shard_key = coalesce(col("doc_id").cast("string"), "text")
    return pmod(xxhash64(shard_key), lit(slots)).cast("int")


def _validate_shard_count(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots:
        raise ValueError(f"{slots} slots can make 1 to {slots} shards, not {shards}")


class _Slot(NamedTuple):
    size: int
    number: int


class _ShardBalancer:
    """Tracks each shard's slots, sorted by ascending size, during rebalancing."""

    def __init__(self, shards: int):
        self._held: list[list[_Slot]] = [[] for _ in range(shards)]
        self._sizes = [0] * shards

    def add(self, shard: int, slot: _Slot) -> None:
        insort(self._held[shard], slot)
        self._sizes[shard] += slot.size

    def lightest_first(self) -> list[int]:
        return sorted(range(len(self._sizes)), key=self._sizes.__getitem__)

    def owners(self) -> tuple[int, ...]:
        by_slot = sorted(
            (slot.number, owner)
            for owner, shard_slots in enumerate(self._held)
            for slot in shard_slots
        )
        return tuple(shard for _, shard in by_slot)

    def narrow_a_gap(self, allowed_gap: float) -> bool:
        """Apply one move or swap involving the smallest or largest shard. Return False if none helps."""
        by_size = self.lightest_first()
        pairs = [(source, by_size[0]) for source in reversed(by_size)]
        pairs += [(by_size[-1], target) for target in by_size[1:]]
        return any(self._trade(source, target, allowed_gap) for source, target in pairs)

    def _trade(self, source: int, target: int, allowed_gap: float) -> bool:
        gap = self._sizes[source] - self._sizes[target]
        if gap <= allowed_gap:
            return False
        if 0 < (outgoing := self._nearest(source, gap / 2)).size < gap:
            self._move(outgoing, source, target)
            return True
        swaps = [
            (self._nearest(source, incoming.size + gap / 2), incoming)
            for incoming in self._held[target]
        ]
        remaining_gap, outgoing, incoming = min(
            (
                (abs(gap - 2 * (outgoing.size - incoming.size)), outgoing, incoming)
                for outgoing, incoming in swaps
            ),
            default=(gap, None, None),
        )
        if remaining_gap < gap:
            self._move(outgoing, source, target)
            self._move(incoming, target, source)
        return remaining_gap < gap

    def _nearest(self, shard: int, size: float) -> _Slot:
        shard_slots = self._held[shard]
        index = bisect(shard_slots, size, key=lambda slot: slot.size)
        return min(
            shard_slots[max(index - 1, 0) : index + 1],
            key=lambda slot: abs(slot.size - size),
        )

    def _move(self, slot: _Slot, source: int, target: int) -> None:
        self._held[source].remove(slot)
        self._sizes[source] -= slot.size
        self.add(target, slot)
