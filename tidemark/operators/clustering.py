"""Order rows so that near ones agree in several columns at once.

Each column is cut into parts with about equally many rows, which makes every row a cell of a grid.  A Hilbert
curve runs through the grid cell by cell, always to a neighbour.  Any stretch of it covers a small range of
every column, so files cut along the curve can be skipped by lookups on any of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values sampled to find where a column's parts begin.
SAMPLE = 20_000
#: Each column is cut into 2 ** BITS parts.
BITS = 4


def hilbert_position(cell: Sequence[int], bits: int) -> int:
    """How far along the curve a cell lies; neighbours on the curve differ by 1 in one coordinate.

    From the coarsest level down, each level adds one digit: which of the 2 ** n sub-cubes the cell lies in, in
    the order in which the curve, as turned at that level, runs through them.
    """
    n, position, entry, direction = len(cell), 0, 0, 0
    mask = (1 << n) - 1

    def turned(word: int, by: int) -> int:
        by %= n
        return ((word >> by) | (word << (n - by))) & mask

    for level in reversed(range(bits)):
        corner = sum(((x >> level) & 1) << i for i, x in enumerate(cell))
        gray = turned(corner ^ entry, direction + 1)
        digit = gray
        while gray:  # the rank of a Gray code
            gray >>= 1
            digit ^= gray
        position = position << n | digit
        # Where the curve enters the sub-cube of this rank, and the axis along which it crosses it.
        start = 0 if digit == 0 else ((digit - 1) & ~1) ^ (((digit - 1) & ~1) >> 1)
        entry ^= turned(start, -(direction + 1))
        odd = digit if digit & 1 else digit - 1
        axis = 0 if digit == 0 else ((odd + 1) & ~odd).bit_length() - 1
        direction = (direction + axis + 1) % n
    return position


def part_bounds(rows: DataFrame, columns: Sequence[str], bits: int = BITS) -> dict[str, list]:
    """For each column, the values at which a new part begins, from a sample of bounded size."""
    share = min(1.0, SAMPLE / max(rows.count(), 1))
    sampled = rows.select(*columns).sample(share, seed=1).collect()
    bounds = {}
    for c in columns:
        values = sorted(r[c] for r in sampled if r[c] is not None)
        bounds[c] = sorted({values[len(values) * i >> bits] for i in range(1, 1 << bits)}) if values else []
    return bounds


def _part(value: Column, bounds: list, first: int = 0) -> Column:
    """The number of bounds at or below a value, found by halving; NULL comes first."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(value >= F.lit(bounds[half]), _part(value, bounds[half + 1:], first + half + 1)).otherwise(_part(value, bounds[:half], first))


def curve_position(bounds: dict[str, list], bits: int = BITS) -> Column:
    """How far along the curve a row lies."""
    cells = F.lit(0)
    for column, values in bounds.items():
        cells = cells * (1 << bits) + _part(F.col(f"`{column}`"), values)
    positions = [hilbert_position(cell, bits) for cell in product(range(1 << bits), repeat=len(bounds))]
    return F.element_at(F.lit(positions), cells + 1)


def clustered(rows: DataFrame, columns: Sequence[str], partitions: int, bits: int = BITS) -> DataFrame:
    """``rows`` in ``partitions`` of about equal size, cut along the curve and sorted by it within.

    Rows of one cell are ordered by the columns themselves, so a cell with very many rows is cut as well.
    """
    order = ["_curve", *columns]
    placed = rows.withColumn("_curve", curve_position(part_bounds(rows, columns, bits), bits))
    return placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("_curve")
