"""Numeric helpers: exact decimal averages rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used when an average must be exact before rounding.  Prices
# carry at most a handful of decimals; 12 keeps them exact, 26 integer digits
# leave room for sums over any realistic tick count.
EXACT_PRICE = "decimal(38,12)"


def exact_average(price: Column, digits: int) -> Column:
    """Aggregate: decimal-exact average of ``price`` rounded half away from zero.

    Averaging in decimal avoids the binary representation error that would
    make ties such as 1.005 round differently from their decimal value.
    """
    avg = F.avg(price.cast(EXACT_PRICE))
    return F.round(avg, digits).cast("double")
