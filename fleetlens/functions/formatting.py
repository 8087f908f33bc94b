"""Display text for numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed4(value: Column) -> Column:
    """A double as plain text with four decimals, e.g. ``0.2000`` or ``12345.6789``.

    ``format_number`` rounds the exact binary value half-to-even, as
    ``'%.4f'`` does in Python; the thousands separators it adds are removed.
    Infinities and NaN print as ``inf``, ``-inf`` and ``nan``.
    """
    return (F.when(F.isnan(value), F.lit("nan"))
            .when(value == F.lit(float("inf")), F.lit("inf"))
            .when(value == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(F.regexp_replace(F.format_number(value, 4), ",", "")))
