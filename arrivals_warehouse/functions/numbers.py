"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column | str, places: int = 0) -> Column:
    """Scales by 10**places and rounds ties to even, as NumPy does: 1.015 to 2 places is 1.01.

    Spark's ``round`` and ``bround`` work on the decimal text of the double and give 1.02.
    """
    x = F.col(x) if isinstance(x, str) else x
    if places == 0:
        return F.rint(x)
    scale = float(10**places)
    return F.rint(x * scale) / scale
