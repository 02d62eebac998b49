"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END = "end of the text"


def whole_json(text: Column) -> Column:
    """The text if it is one valid JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows it.  As the first of two elements of an
    array, a value must end where its text ends.  Repeated keys are valid.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == END), text)
