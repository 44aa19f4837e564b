"""Numerically stable running sums of doubles that support subtracting previously added values.

Adding 1e20 to a running sum loses the cents, and subtracting it later does not restore them. Decimals
preserve them, but are several times slower and can overflow. Instead, each value is split at fixed bit
positions. Parts between two split points are integer multiples of the same unit, so doubles add and
subtract them exactly. Only the fractional part has rounding error, far below the precision of an amount.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

# A double has a 53-bit significand, so this leaves 23 bits of headroom for carries.
_BITS_PER_PART = 30


def summable_parts(rows: DataFrame, column: str) -> list[str]:
    """Return SQL expressions that split a column of finite numbers into additive parts, largest first.

    The column is scanned once so that splits are made only at magnitudes present in the data. Typical
    amounts have two parts: integer and fractional.
    """
    value = f"double({column})"
    magnitude = f"int(log2(greatest(abs({value}), 1.0D)) / {_BITS_PER_PART})"
    (magnitude_mask,) = rows.selectExpr(
        f"zeroifnull(bit_or(shiftleft(1L, {magnitude})))"
    ).first()
    # A 53-bit significand can extend into the two parts below its most significant part.
    part_mask = magnitude_mask | magnitude_mask >> 1 | magnitude_mask >> 2 | 1
    split_points = [
        2.0 ** (_BITS_PER_PART * index)
        for index in range(part_mask.bit_length())
        if part_mask >> index & 1
    ]
    remainders = [
        value,
        *[f"{value} % {split_point!r}D" for split_point in reversed(split_points)],
    ]
    return [
        *[f"({upper} - {lower})" for upper, lower in pairwise(remainders)],
        remainders[-1],
    ]
