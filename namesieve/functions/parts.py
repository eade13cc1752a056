"""Column builders for names held as separate first, middle and last parts.

Parts are measured raw, without trimming. Unlike the single-name features,
these follow SQL three-valued logic: a NULL part can make a flag NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def part_length(part: Column) -> Column:
    """Untrimmed length in code points; NULL for a NULL part, 0 when empty."""
    return F.length(part)


def has_space(*parts: Column) -> Column:
    """True if any part contains U+0020, else NULL if some part is NULL, else false."""
    test = None
    for part in parts:
        clause = part.contains(" ")
        test = clause if test is None else test | clause
    return test


def is_middle_initial(middle: Column) -> Column:
    """Exactly two code points, the second a period (``K.``, ``3.``); NULL stays NULL."""
    return middle.like("_.")
