"""Small DataFrame steps shared by the readers and operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, with ``columns``.

    Written as a generator (each row becomes an array of zero or one struct) rather than a
    filter. Catalyst pushes a filter below the projections it reads and substitutes their
    expressions, so a filter on parsed columns would parse every value twice: once to test
    it and once to output it. A generator is not pushed down, so the parse runs once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
