"""Display formats of the web client, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(col: Column) -> Column:
    """Latency as the client shows it: exactly two decimals, '' for null.

    The client rounds the exact binary value of the double with halves away from zero. A double is
    exactly halfway between two hundredths only when eight times its absolute value is an odd
    integer; for those, Java's ``%.2f`` rounds half up on the exact value. Every other value is
    rounded by ``DecimalFormat`` on its exact binary value, where the rounding mode never comes
    into play. ``DecimalFormat`` writes negative zero as ``-0.00``, so zero is handled apart; a
    negative value that rounds to zero keeps its sign, as in the client.
    """
    tie = (F.abs(col) * F.lit(8)) % F.lit(2) == F.lit(1)
    text = (
        F.when(col == F.lit(0.0), F.lit("0.00"))
        .when(tie, F.format_string("%.2f", col))
        .otherwise(F.call_function("format_number", col, F.lit("0.00")))
    )
    return F.coalesce(text, F.lit(""))
