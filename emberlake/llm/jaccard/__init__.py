"""Exact Jaccard self-join of word shingle sets, implemented as a metric-space similarity join.

`join` provides the entry points. It deduplicates identical sets, uses `islands` to separate sets
that are too distant for pivot-based pruning into candidate components, and uses `regions` to
recursively partition each component around pivots until every region fits in one task. `geometry`
partitions and joins a region within a single task.
"""
