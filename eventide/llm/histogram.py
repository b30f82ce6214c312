"""Exact weighted boundaries of a sort order, found without sorting.

Each round counts the exact weight in 1,024 equal slices of every key interval
that still holds a wanted boundary, and keeps the one slice around it.  The
driver sees at most 1,024 sums per boundary and round, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are integers from 0 to 2**KEY_BITS - 1.
KEY_BITS = 60
STEP_BITS = 10


def find_boundaries(keyed: DataFrame, targets: list[float], tolerance: float, at_most: bool = False) -> list[int]:
    """For each target, a key below which the weights sum to the target.

    ``keyed`` has ``key`` (a long of ``KEY_BITS`` bits, never null) and
    ``weight`` (a long, at least 0).  The sum misses the target by no more than
    ``tolerance``, or by the rows of one key where those weigh more.  With
    ``at_most`` the sum never exceeds the target.
    """
    found: dict[int, int] = {}
    # For each open target: the interval's number at the present width, and the weight below it.
    open_at = {i: (0, 0) for i in range(len(targets))}
    shift = KEY_BITS
    while open_at:
        intervals = sorted({interval for interval, _ in open_at.values()})
        inside = keyed if shift == KEY_BITS else keyed.where(F.shiftright("key", shift).isin(intervals))
        shift -= STEP_BITS
        counted = inside.groupBy(F.shiftright("key", shift).alias("slice")).agg(
            F.sum("weight").alias("weight"), F.count("*").alias("n")
        )
        slices: dict[int, list[tuple[int, int, int]]] = {}
        for s, weight, n in sorted(tuple(r) for r in counted.collect()):
            slices.setdefault(s >> STEP_BITS, []).append((s, weight, n))
        still_open = {}
        for i, (interval, below) in open_at.items():
            for s, weight, n in slices.get(interval, []):
                if below + weight >= targets[i]:
                    break
                below += weight
            else:
                found[i] = (interval + 1) << (shift + STEP_BITS)
                continue
            short, over = targets[i] - below, below + weight - targets[i]
            if short <= tolerance or n == 1 or not shift:
                found[i] = (s if at_most or short <= over else s + 1) << shift
            elif over <= tolerance and (not at_most or not over):
                found[i] = (s + 1) << shift
            else:
                still_open[i] = (s, below)
        open_at = still_open
    return [found[i] for i in range(len(targets))]
