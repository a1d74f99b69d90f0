"""Rounding rules of the reports.

Shares are rounded half away from zero with integer arithmetic, so 1 row in 32 is 3.13 and not
the 3.12 that binary doubles would give. Mean scores of the summary are rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, total: Column) -> Column:
    """100 * part / total to two decimals, halves away from zero; null when total is 0."""
    scaled = F.floor((part * 20000 + total) / (total * 2))
    return F.when(total > 0, scaled / 100)


def round_half_even_2(x: Column) -> Column:
    """Two decimals, halves to even on the scaled value."""
    return F.rint(x * 100) / 100


def safe_ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))
