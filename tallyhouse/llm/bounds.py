"""Limit the size of data broadcast to executors."""

import math
from collections.abc import Callable, Iterable
from typing import TypeVar

Item = TypeVar("Item")


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], max_size: int
) -> list[list[Item]]:
    """Group consecutive items into batches of total size at most `max_size`. An oversized item gets its own batch."""
    batches, batch_size = [], math.inf
    for item in items:
        if batch_size + size_fn(item) > max_size:
            batches.append([])
            batch_size = 0
        batches[-1].append(item)
        batch_size += size_fn(item)
    return batches
