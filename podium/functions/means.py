"""Exact, half-up rounded means.

Averages of body measurements are published rounded half up to two places.
A double average cannot do that reliably: 1818.3 / 12 is exactly 151.525, but
the double sum divides to 151.52499999999998 and rounds down. The helpers
here sum whole parts and fractions apart, as integers, and round the quotient
with integer division, so ties round up however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractions are summed in units of this many decimal places.
FRACTION_PLACES = 12
_EXACT = f"decimal(31,{FRACTION_PLACES})"


def weighted_sum(value: str | Column, weight: str | Column | None = None) -> Column:
    """Exact sum of `value` (times an integer `weight`, when given).

    A struct of ``whole`` parts, ``fraction`` units and, for values too large
    for either, their ``large`` double sum, which is NULL when there are none.
    """
    v = F.col(value) if isinstance(value, str) else value
    n = F.lit(1) if weight is None else F.col(weight) if isinstance(weight, str) else weight
    exact = v.try_cast(_EXACT)
    whole = F.floor(exact)
    fraction = ((exact - whole) * 10**FRACTION_PLACES).cast(f"decimal({FRACTION_PLACES + 1},0)")
    count = n.cast("decimal(18,0)")
    large = F.when(exact.isNull(), v.cast("double") * n)
    return F.struct(
        F.sum(whole.cast("decimal(19,0)") * count).alias("whole"),
        F.sum(fraction * count).alias("fraction"),
        F.sum(large).alias("large"),
    )


def merged_sum(total: str) -> Column:
    """Sum of several sums of :func:`weighted_sum`, in the same form."""
    parts = ("whole", "fraction", "large")
    return F.struct(*[F.sum(F.col(f"{total}.{p}")).alias(p) for p in parts])


def sum_as_double(total: str) -> Column:
    """`total` of :func:`weighted_sum` as one double; NULL when nothing was summed."""
    exact = F.col(f"{total}.whole").cast("double") + F.col(f"{total}.fraction").cast("double") / 10**FRACTION_PLACES
    large = F.col(f"{total}.large")
    return F.coalesce(exact + large, exact, large)


def half_up_mean(total: str, count: str, places: int = 2) -> Column:
    """`total` of :func:`weighted_sum` / column `count`, rounded half up to
    `places`, as double.

    The whole sum is divided first; its remainder and the fractions then give
    the places, so no intermediate result is rounded. Values that are too large
    to sum exactly make the mean a rounded double. NULL when the count is 0 or
    nothing was summed.
    """
    scale, unit = 10**places, 10**FRACTION_PLACES
    n = f"cast(`{count}` as decimal(18,0))"
    whole = f"coalesce(`{total}`.whole, 0)"
    rest = f"(({whole} % {n}) * {unit} + coalesce(`{total}`.fraction, 0))"
    steps = f"(({rest} * {2 * scale} + {n} * {unit}) div ({n} * {2 * unit}))"
    exact = f"cast(cast({whole} div {n} as decimal(20,0)) * {scale} + {steps} as double) / {scale}"
    rounded = f"round((coalesce(`{total}`.large, 0) + cast({whole} as double)) / `{count}`, {places})"
    # Integer division gives a 64-bit quotient.
    beyond = f"abs({whole}) >= {n} * cast(9000000000000000000 as decimal(19,0))"
    return F.expr(
        f"case when `{count}` > 0 and (`{total}`.large is not null or {beyond}) then {rounded} "
        f"when `{count}` > 0 and `{total}`.whole is not null then {exact} end"
    )
