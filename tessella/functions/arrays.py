"""Column expressions for element-wise math on scalars and on array columns.

Every function here returns a ``Column`` built from Spark's own expressions, so
it runs inside the JVM (no Python UDF). Semantics follow IEEE double arithmetic
as NumPy does, which differs from Spark SQL in a few places:

* ANSI division by zero raises; here ``x / 0`` is ±infinity or NaN.
* Spark treats ``NaN = NaN`` and ``NaN > x`` as true; comparisons here are false
  whenever a NaN is involved.
* ``pow(1, NaN)`` is NaN in Java; here it is 1, as in C and NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def INF() -> Column:
    """Literal +infinity."""
    return F.lit(float("inf"))


def NEG_INF() -> Column:
    """Literal -infinity."""
    return F.lit(float("-inf"))


def NAN() -> Column:
    """Literal NaN."""
    return F.lit(float("nan"))


def parse_float_array(text: Column) -> Column:
    """Parse array text such as ``[0.5,NaN,-Infinity,null]`` as float32 values.

    Malformed text gives null; ``null`` tokens give null elements.
    """
    return F.from_json(text, "array<float>")


def to_double_array(arr: Column) -> Column:
    """Widen an array column to ``array<double>`` (exact for float32 values)."""
    return arr.cast("array<double>")


def is_finite(x: Column) -> Column:
    """True for values that are neither NaN nor infinite."""
    return ~F.isnan(x) & (x != INF()) & (x != NEG_INF())


# ---------------------------------------------------------------- scalar math


def ieee_divide(a: Column, b: Column) -> Column:
    """True division where ``x/0`` is +inf for x > 0, -inf for x < 0, NaN otherwise."""
    by_zero = F.when(a > 0, INF()).when(a < 0, NEG_INF()).otherwise(NAN())
    return F.when(b == 0, F.when(F.isnan(a), NAN()).otherwise(by_zero)).otherwise(a / b)


def ieee_pow(base: Column, exponent: Column) -> Column:
    """``base ** exponent`` with ``x**0 = 1`` (NaN too) and ``1**y = 1`` (NaN too)."""
    return F.when(exponent == 0, F.lit(1.0)).when(base == 1, F.lit(1.0)).otherwise(F.pow(base, exponent))


def floor_remainder(x: Column, d: float) -> Column:
    """``x - d*floor(x/d)``: the remainder with the sign of the divisor.

    Built from the truncating remainder ``%`` (Spark's ``floor`` of NaN is 0).
    Adding 0.0 turns a -0.0 result into 0.0.
    """
    dl = F.lit(float(d))
    r = x % dl
    fix = (r != 0) & ((r < 0) != (dl < 0))
    return F.when(fix, r + dl).otherwise(r) + F.lit(0.0)


def sigmoid(x: Column) -> Column:
    """Logistic function; saturates to 0 and 1 without error, keeps NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def clamp_min(x: Column, lo: float) -> Column:
    """``max(x, lo)`` that keeps NaN (the rectifier for ``lo = 0``)."""
    return F.when(F.isnan(x), x).otherwise(F.greatest(x, F.lit(float(lo))))


def gt(x: Column, c) -> Column:
    """``x > c`` that is false for NaN."""
    return ~F.isnan(x) & (x > c)


def lt(x: Column, c) -> Column:
    """``x < c`` that is false for NaN."""
    return ~F.isnan(x) & (x < c)


def eq(a: Column, b: Column) -> Column:
    """IEEE equality: NaN equals nothing; -0.0 equals 0.0."""
    return ~F.isnan(a) & ~F.isnan(b) & (a == b)


def round_half(x: Column) -> Column:
    """Round a double to the nearest IEEE half-precision value, ties to even.

    The spacing of half values at magnitude ``2**e`` is ``2**(e-10)``, with
    ``e`` held at -14 or more (subnormals). Magnitudes of 65520 or more become
    infinity; NaN and zero pass through.
    """
    ax = F.abs(x)
    e = F.greatest(F.floor(F.log2(ax)), F.lit(-14))
    q = F.pow(F.lit(2.0), e - F.lit(10))
    rounded = F.bround(x / q, 0) * q
    return (
        F.when(F.isnan(x) | (x == 0), x)
        .when(ax >= 65520, F.when(x > 0, INF()).otherwise(NEG_INF()))
        .otherwise(rounded)
    )


# ------------------------------------------------------------ array helpers


def amap(arr: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to every element of an array column."""
    return F.transform(arr, fn)


def asum(arr: Column) -> Column:
    """Sum of a double array, left to right; 0.0 for an empty array."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def adot(a: Column, b: Column) -> Column:
    """Inner product of two double arrays of equal length."""
    return asum(F.zip_with(a, b, lambda x, y: x * y))


def argmax_first(arr: Column) -> Column:
    """0-based position of the largest element, lowest on ties; a NaN wins.

    Spark orders NaN above every number, so ``array_max`` is NaN when one is
    present and ``array_position`` finds its first occurrence.
    """
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def argmin_first(arr: Column) -> Column:
    """0-based position of the smallest element, lowest on ties; a NaN wins."""
    has_nan = F.exists(arr, lambda x: F.isnan(x))
    pos = F.when(has_nan, F.array_position(arr, NAN())).otherwise(F.array_position(arr, F.array_min(arr)))
    return (pos - 1).cast("int")


def logsumexp(z: Column) -> Column:
    """``ln(sum(exp(z)))`` shifted by the maximum, safe for logits near ±1000."""
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, t: acc + F.exp(t - m)))


def positions(n: Column, type_: str = "bigint") -> Column:
    """``[0, 1, ..., n-1]``, empty when ``n <= 0`` (``sequence(0, -1)`` would count down)."""
    return F.when(n > 0, F.sequence(F.lit(0).cast(type_), (n - 1).cast(type_))).otherwise(
        F.array().cast(f"array<{type_}>")
    )
