"""Timestamp parsing and formatting for the zoneless ISO text used on the wire.

Ticks carry event and send times as text such as ``2026-03-05T10:00:01.123000``
(UTC, no zone).  Feeds are dirty: some values end in ``Z``, some use a space
instead of ``T``, and some are empty, ``NaT`` or NULL.  Everything here is a
Column expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wire form: date, 'T' or one space, time, optional 1-6 digit
# fraction, optional trailing 'Z'.
ISO_TICK_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

MICROS_PER_SECOND = 1_000_000


def parse_utc(text: Column) -> Column:
    """Parse wire time text as a UTC timestamp; anything else gives NULL.

    The shape is checked first, then the text is cast directly: the cast
    accepts 'T' or a space and an optional 'Z'.  Zoneless text is read in
    the session time zone, which jobs pin to UTC (``runtime.use_utc``).
    """
    return F.when(text.rlike(ISO_TICK_TIME), text.try_cast("timestamp"))


def iso_text(ts: Column) -> Column:
    """Format a timestamp as zoneless ISO text; microseconds only when non-zero.

    Requires the session time zone to be UTC (see ``sources.tables.use_utc``).
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    fraction = F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction)
    )


def minute_label(minute: Column) -> Column:
    """Chart label of a minute: ``yyyy-MM-ddTHH:mm:00Z``."""
    return F.date_format(minute, "yyyy-MM-dd'T'HH:mm:00'Z'")


def utc_literal(value: str) -> Column:
    """A timestamp literal read as UTC whatever the session zone."""
    text = value.strip().replace(" ", "T")
    if not text.endswith("Z") and "+" not in text[10:]:
        text = text + "Z"
    return F.lit(text).cast("timestamp")


def whole_seconds(ts: Column) -> Column:
    """Timestamp truncated to whole seconds."""
    return F.date_trunc("second", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_SECOND)
