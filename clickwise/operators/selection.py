"""Row selection on flags computed by expensive expressions.

Spark pushes a filter below the projection that defines its condition and
substitutes the definition, so a flag such as "both JSON lists parsed" would
be evaluated twice: once to filter and once to project. Selecting through a
generator keeps the flag an output of a single evaluation: each row becomes
an array of zero or one structs, and ``inline`` emits it. The optimizer does
not push filters into generated columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, flag_col: str, keep: bool = True) -> DataFrame:
    """The rows whose boolean ``flag_col`` is ``keep`` (null counts as false), flag dropped."""
    row = F.struct(*[F.col(c) for c in df.columns])

    def wanted(s):
        flag = F.coalesce(s[flag_col], F.lit(False))
        return flag if keep else ~flag

    return df.select(F.inline(F.filter(F.array(row), wanted))).drop(flag_col)
