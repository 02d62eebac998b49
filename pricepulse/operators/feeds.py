"""Market feeds: raw payloads to wire ticks.

Three feeds arrive as raw JSON payloads:

* trade (pushed): ``{"data": {"e": "trade", "E": <epoch ms>, "s": <SYMBOL>, "p": "<price>"}}``
* spot (polled): ``{"data": {"amount": "<price>"}}`` for the requested pair
* price_map (polled): ``{"<coin>": {"usd": <number>}, ...}``

Payloads are parsed once into Spark's Variant type, which keeps JSON value
types and case-sensitive keys (``e`` and ``E`` differ), so each field is
checked for the right JSON type without a Python parser.  Malformed or
cut-off payloads parse to NULL and give no tick.  Feed symbols are mapped to
sensors with a join against the (small, size-checked) symbol table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.json import whole_json
from pricepulse.functions.times import iso_text
from pricepulse.operators.series import ordered_frames

# A plain finite decimal number written as text: digits with an optional
# fraction and sign; no exponent, grouping commas, NaN or infinity.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Epoch milliseconds of the years 1 to 9999, which timestamps can hold.
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

SOURCES = {"trade": "TradeStream", "spot": "SpotPoll", "price_map": "PriceMap"}

TICK_COLUMNS = ["msg_id", "symbol", "ts", "price"]


def _json_type(value: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | type_name.startswith("DECIMAL")


def _finite(price: Column) -> Column:
    """Whether a parsed number is one: text such as 400 digits reads as infinity."""
    return F.abs(price) < float("inf")


def _messages(messages: DataFrame, feed: str) -> DataFrame:
    """One row per message id of ``feed`` (redelivered copies are identical)."""
    return messages.where(F.col("feed") == feed).dropDuplicates(["msg_id"])


def normalize_trades(messages: DataFrame) -> DataFrame:
    """Trade messages to (msg_id, symbol, ts, price, received_at) ticks."""
    m = _messages(messages, "trade").withColumn("_v", F.try_parse_json(whole_json(F.col("payload"))))
    v = F.col("_v")
    p_text = F.try_variant_get(v, "$.data.p", "string")
    ok = (
        v.isNotNull()
        & (F.try_variant_get(v, "$.data.e", "string") == "trade")
        & (_json_type(v, "$.data.e") == "STRING")
        & (_json_type(v, "$.data.s") == "STRING")
        & _json_type(v, "$.data.E").isin(*INTEGER_TYPES)
        & (_json_type(v, "$.data.p") == "STRING")
        & F.try_variant_get(v, "$.data.E", "bigint").between(*EPOCH_MILLIS)
        & p_text.rlike(PLAIN_DECIMAL)
    )
    return m.where(F.coalesce(ok, F.lit(False))).select(
        "msg_id",
        F.lower(F.try_variant_get(v, "$.data.s", "string")).alias("symbol"),
        F.timestamp_millis(F.try_variant_get(v, "$.data.E", "bigint")).alias("ts"),
        p_text.cast("double").alias("price"),
        "received_at",
    ).where(_finite(F.col("price")))


def normalize_spot(messages: DataFrame) -> DataFrame:
    """Spot replies to ticks for the requested pair, stamped with receive time."""
    m = _messages(messages, "spot").withColumn("_v", F.try_parse_json(whole_json(F.col("payload"))))
    v = F.col("_v")
    kind = _json_type(v, "$.data.amount")
    text = F.try_variant_get(v, "$.data.amount", "string")
    ok = v.isNotNull() & (((kind == "STRING") & text.rlike(PLAIN_DECIMAL)) | _is_number(kind))
    return m.where(F.coalesce(ok, F.lit(False))).select(
        "msg_id",
        F.col("requested").alias("symbol"),
        F.col("received_at").alias("ts"),
        F.when(kind == "STRING", text.cast("double"))
        .otherwise(F.try_variant_get(v, "$.data.amount", "double"))
        .alias("price"),
        "received_at",
    ).where(_finite(F.col("price")))


def normalize_price_map(messages: DataFrame) -> DataFrame:
    """Price maps exploded to one tick per coin with a numeric ``usd``."""
    m = _messages(messages, "price_map").select(
        "msg_id", "received_at", F.from_json(whole_json(F.col("payload")), "map<string,string>").alias("_m")
    )
    coins = m.select("msg_id", "received_at", F.explode("_m").alias("symbol", "_text")).withColumn(
        "_v", F.try_parse_json("_text")
    )
    kind = _json_type(F.col("_v"), "$.usd")
    return coins.where(F.coalesce(_is_number(kind), F.lit(False))).select(
        "msg_id",
        "symbol",
        F.col("received_at").alias("ts"),
        F.try_variant_get(F.col("_v"), "$.usd", "double").alias("price"),
        "received_at",
    ).where(_finite(F.col("price")))


def map_feed_symbols(trades: DataFrame, spots: DataFrame, price_maps: DataFrame, symbols: DataFrame) -> DataFrame:
    """Tag rows with their feed and map (feed, symbol) to a sensor.

    Unmatched trades are dropped; unmatched polled rows keep a NULL sensor.
    """
    rows = (
        trades.withColumn("feed", F.lit("trade"))
        .unionByName(spots.withColumn("feed", F.lit("spot")))
        .unionByName(price_maps.withColumn("feed", F.lit("price_map")))
    )
    sym = symbols.select("feed", "symbol", "sensor_id")
    j = rows.join(sym, ["feed", "symbol"], "left")
    return j.where((F.col("feed") != "trade") | F.col("sensor_id").isNotNull())


def dedup_consecutive_trades(trades: DataFrame) -> DataFrame:
    """Drop a trade whose time equals the previous trade of its sensor in arrival order.

    Arrival order is (received_at, msg_id).  Only adjacent repeats count.  The
    per-sensor order comes from ``series.ordered_frames`` (skew-safe blocks
    for large inputs).
    """
    def previous(spec):
        return {"_prev_ts": F.lag("ts", 1).over(spec)}

    out = ordered_frames(trades, [previous], halo=1, order=("received_at", "msg_id"))
    keep = F.col("_prev_ts").isNull() | (F.col("ts") != F.col("_prev_ts"))
    return out.where(keep).drop("_prev_ts", "pos")


def feed_ticks(mapped: DataFrame, assets: DataFrame, dedup: bool = True) -> DataFrame:
    """Merge the feeds into wire ticks (no cross-feed de-duplication).

    ``mapped`` is ``map_feed_symbols`` output.  Trades are de-duplicated on
    consecutive times first unless ``dedup`` is False (the caller already
    did).  crypto_name is the asset's name or 'Unknown'.
    """
    trades = mapped.where(F.col("feed") == "trade")
    if dedup:
        trades = dedup_consecutive_trades(trades)
    polled = mapped.where(F.col("feed") != "trade")
    ticks = trades.unionByName(polled)
    names = assets.select("sensor_id", F.col("name").alias("_name"))
    j = ticks.join(names, "sensor_id", "left")
    source = F.create_map(*[F.lit(x) for kv in SOURCES.items() for x in kv])[F.col("feed")]
    return j.select(
        "msg_id",
        "symbol",
        "sensor_id",
        F.coalesce("_name", F.lit("Unknown")).alias("crypto_name"),
        "price",
        F.col("price").alias("temp"),
        "ts",
        source.alias("source"),
        "received_at",
    )


def encode_wire_ticks(ticks: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Wire messages keyed by sensor: the seven-field JSON tick as ``value``.

    NULL fields are written as JSON null, so a tick without a sensor still
    carries ``"sensor_id": null``.
    """
    sent = sent_at if sent_at is not None else F.current_timestamp()
    body = F.struct(
        "sensor_id",
        "crypto_name",
        "price",
        "temp",
        iso_text(F.col("ts")).alias("timestamp"),
        "source",
        iso_text(sent).alias("ingestion_time"),
    )
    return ticks.select(
        "msg_id",
        "symbol",
        F.col("sensor_id").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )
