"""Messages of the tick topic as a consumer received them, copies included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.json import whole_json
from pricepulse.functions.times import parse_utc
from pricepulse.sources.landed import WIRE_LINE

MESSAGE = ["partition_no", "record_offset"]


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each message once, at its first delivery, however late copies come."""
    order = F.struct("delivered_at", "delivery_id")
    return deliveries.groupBy(*MESSAGE).agg(F.min("delivered_at").alias("delivered_at"), F.min_by("value", order).alias("value"))


def message_ticks(messages: DataFrame) -> DataFrame:
    """Ticks of messages with valid JSON: the message's columns but ``value``, with sensor_id, ts and price."""
    m = F.from_json("value", WIRE_LINE)
    return messages.where(whole_json(F.col("value")).isNotNull()).select(
        *[c for c in messages.columns if c != "value"],
        m["sensor_id"].alias("sensor_id"),
        parse_utc(m["timestamp"]).alias("ts"),
        F.coalesce(m["temp"], m["price"]).alias("price"),
    )
