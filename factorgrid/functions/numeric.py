"""Numeric column expressions with spreadsheet-style float semantics.

Spark's ANSI mode raises on division by zero and ``try_divide`` returns
null, while the study needs IEEE-like results: a positive amount over zero
is +Infinity.  These helpers state that rule once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def guarded_divide(numerator, denominator) -> Column:
    """Divide as floating point does, without ANSI errors.

    * a null operand gives null;
    * a zero denominator gives +/-Infinity by the sign of the numerator,
      and null when the numerator is also zero;
    * a NaN result (for example Infinity / Infinity) becomes null.
    """
    n, d = _col(numerator), _col(denominator)
    quotient = F.try_divide(n.cast("double"), d.cast("double"))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)))
        .otherwise(nan_to_null(quotient))
    )


def clip_values(c, lo: float, hi: float) -> Column:
    """Cap to ``[lo, hi]``; null stays null and infinities land on a bound.

    ``least``/``greatest`` would turn a null into a bound, so this is a
    ``CASE`` chain.
    """
    c = _col(c)
    return (
        F.when(c >= F.lit(hi), F.lit(hi))
        .when(c <= F.lit(lo), F.lit(lo))
        .otherwise(c)
        .cast("double")
    )
