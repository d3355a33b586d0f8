"""Dyadic interval decomposition, which turns a point-in-interval range join into an equi-join.

An interval is split into aligned power-of-two cells, at most two of each size, and a point lies in one cell of each
size. They share exactly one cell if the point is inside the interval, and none otherwise. A join on cells therefore
produces no false positives, however many rows share a key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end for open-ended intervals, in epoch microseconds (about 146,000 years in the future).
OPEN_END_MICROS = 1 << 62


def decompose_interval(start: Column, end: Column) -> Column:
    """Decompose the non-empty integer interval ``[start, end)`` into ``(level, number)`` cells."""

    def boundary_cells(level: Column) -> Column:
        start_index = _shift_right(start - 1, level) + 1
        end_index = _shift_right(end, level)
        return F.array(
            F.when(
                (start_index < end_index) & _is_odd(start_index),
                _cell_struct(level, start_index),
            ),
            F.when(
                (start_index < end_index) & _is_odd(end_index),
                _cell_struct(level, end_index - 1),
            ),
        )

    return F.array_compact(
        F.flatten(F.transform(_cell_levels(end - start), boundary_cells))
    )


def enclosing_cells(
    point: Column, max_length: Column | int = OPEN_END_MICROS
) -> Column:
    """Return the cells that contain a point, for intervals of at most ``max_length`` units."""
    return F.transform(
        _cell_levels(F.lit(max_length)),
        lambda level: _cell_struct(level, _shift_right(point, level)),
    )


def end_micros(valid_to: Column | str) -> Column:
    """Return the end of a validity interval in epoch microseconds, or OPEN_END_MICROS if it is open-ended."""
    return F.coalesce(F.unix_micros(valid_to), F.lit(OPEN_END_MICROS))


def _cell_levels(length: Column) -> Column:
    return F.sequence(F.lit(0), F.length(F.bin(length)) - 1)


def _shift_right(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftright", value, n_bits)


def _is_odd(value: Column) -> Column:
    return value.bitwiseAND(1) == 1


def _cell_struct(level: Column, index: Column) -> Column:
    return F.struct(level.alias("level"), index.alias("number"))
