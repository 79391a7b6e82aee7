"""Table parts: the folders that make up a store table, each covering one range of companies."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container

# Maps each folder path to [file count, total bytes], ordered from oldest to newest.
Parts = dict[str, list[int]]

MAX_PARTS_PER_RANGE = 12


def range_of(path: str) -> int:
    return int(path.rpartition("=")[2])


def filter_parts_by_range(parts: Parts, ranges: Container[int]) -> Parts:
    return {path: size for path, size in parts.items() if range_of(path) in ranges}


def exclude_parts(parts: Parts, excluded_paths: Container[str]) -> Parts:
    return {path: size for path, size in parts.items() if path not in excluded_paths}


def select_parts_to_compact(parts: Parts, max_parts: int) -> Parts:
    """Select the parts to merge into each range's next write to keep it within ``max_parts``.

    Uses size-tiered compaction: working from newest to oldest, select parts until the range is
    under the limit, then continue while a part is at most twice the size of those already selected.
    A large old part is therefore rewritten only after substantial new data has accumulated.
    """
    paths_by_range, to_compact = defaultdict(list), {}
    for path in parts:
        paths_by_range[range_of(path)].append(path)
    for paths in paths_by_range.values():
        merged_bytes = 0
        while len(paths) >= max_parts or (
            paths and parts[paths[-1]][1] <= 2 * merged_bytes
        ):
            path = paths.pop()
            to_compact[path] = parts[path]
            merged_bytes += parts[path][1]
    return to_compact
