"""The speed path as one stateful streaming query.

Ticks and model writes are merged into one event stream keyed by sensor.
Per sensor the state holds the EMA (mean, variance, count) once the sensor is
seeded, and a list of held ticks before.  Before its first model entry a
sensor's ticks are held; the first entry seeds the EMA, the first ``limit``
ticks that came before the entry was written are replayed in seq order, and then
the ones that came after it are scored.  Later model writes never reseed a sensor.

Held ticks keep the time they came, so it makes no difference whether a write is
noticed before, with or one micro-batch after the ticks around it: only ticks of
earlier micro-batches are dropped beyond ``limit``.  State per sensor is bounded
by the limit and one micro-batch, whatever the stream length.

Accepted ticks are upserted into the serving table: each micro-batch writes
its rows under its batch id and readers keep, per (sensor, millisecond), the
row with the greatest seq, so replaying a batch changes nothing.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from pricepulse.operators import ema
from pricepulse.operators.serving import serving_upsert
from pricepulse.sources.deliveries import message_ticks
from pricepulse.sources.models import ENTRY, valid_writes
from pricepulse.sources.tables import MODEL_SNAPSHOTS, read_parquet
from pricepulse.streaming.sinks import read_batches, with_trigger, write_batch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCORED = StructType(
    [
        StructField("seq", LongType()),
        StructField("sensor_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", DoubleType()),
        StructField("replayed", BooleanType()),
        StructField("mean", DoubleType()),
        StructField("variance", DoubleType()),
        StructField("count", LongType()),
        StructField("accepted", BooleanType()),
    ]
)

SERVING = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", DoubleType()),
        StructField("seq", LongType()),
    ]
)


def tick_events(ticks: DataFrame) -> DataFrame:
    """Scorable ticks as events, arriving at their send time.  Times are in microseconds."""
    scorable = ticks.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
    return scorable.select(
        "sensor_id",
        F.lit(1).cast("bigint").alias("kind"),
        F.unix_micros("ingested_at").alias("at"),
        "seq",
        F.unix_micros("ts").alias("ts"),
        "price",
        F.lit(None).cast("double").alias("seed_mean"),
        F.lit(None).cast("double").alias("seed_std"),
        F.lit(None).cast("double").alias("seed_count"),
    )


def model_events(snapshots: DataFrame) -> DataFrame:
    """Model entries as events, arriving at their write time."""
    entries = valid_writes(snapshots).select(
        "snapshot_id", "written_at", F.explode("_entries").alias("sensor_id", "_text")
    )
    e = F.from_json("_text", ENTRY)
    return entries.select(
        "sensor_id",
        F.lit(0).cast("bigint").alias("kind"),
        F.unix_micros("written_at").alias("at"),
        F.col("snapshot_id").alias("seq"),
        F.lit(None).cast("bigint").alias("ts"),
        F.lit(None).cast("double").alias("price"),
        e["mean"].alias("seed_mean"),
        e["std_dev"].alias("seed_std"),
        e["count"].alias("seed_count"),
    )


class HoldAndScore(StatefulProcessor):
    """Holds a sensor's ticks until its first model entry, replays them and scores what follows.

    With ``offsets_from`` (microseconds), seq is the position in a topic partition that holds all ticks of the
    sensor: first deliveries come in that order, so a tick that is not past the last position is a redelivery,
    however late, and is skipped; so are messages first delivered before that time.
    """

    TICK = ("seq", "ts", "price", "at")

    def __init__(self, limit: int, k: float, offsets_from: int | None) -> None:
        self.limit, self.k, self.offsets_from = limit, k, offsets_from

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ema = handle.getValueState("ema", "mean double, variance double, count bigint, seeded_at bigint, replayed bigint")
        self.held = handle.getListState("held", "seq bigint, ts bigint, price double, at bigint")
        self.last = handle.getValueState("last", "seq bigint")

    def close(self) -> None:
        """Nothing is open besides the state."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows), ignore_index=True)
        ticks = self._new(events[events["kind"] == 1][list(self.TICK)].sort_values(["seq", "at"]))
        state = self.ema.get()
        if state is None:
            held = pd.DataFrame(list(self.held.get()), columns=self.TICK)
            models = events[events["kind"] == 0].sort_values(["at", "seq"])
            if models.empty:
                self._hold(held, ticks)
                return
            ticks = pd.concat([f for f in (held, ticks) if len(f)] or [ticks]).sort_values("seq", kind="stable")
            self.held.clear()
            state = (*self._seed(models.iloc[0]), int(models.iloc[0]["at"]), 0)
        mean, variance, count, seeded_at, replayed = state
        early = ticks["at"] < seeded_at  # false where the time is missing
        backlog = ticks[early].head(self.limit - replayed)
        out: list[tuple] = []
        now = self._score(backlog, True, (mean, variance, count), key[0], out)
        now = self._score(ticks[~early], False, now, key[0], out)
        self.ema.update((*now, seeded_at, replayed + len(backlog)))
        yield pd.DataFrame(out, columns=SCORED.fieldNames())

    def _new(self, ticks: pd.DataFrame) -> pd.DataFrame:
        """The ticks without redeliveries and without those that came too early."""
        if self.offsets_from is None or ticks.empty:
            return ticks
        last = self.last.get()
        if last is not None:
            ticks = ticks[ticks["seq"] > last[0]]
        if len(ticks):
            self.last.update((int(ticks["seq"].max()),))
        return ticks.drop_duplicates("seq").query("at >= @self.offsets_from")

    def _hold(self, held: pd.DataFrame, ticks: pd.DataFrame) -> None:
        """Add ticks to the held ones.  A write that covers the new ones may still be noticed, so they stay once more."""
        if len(ticks):
            old = held.sort_values("seq", kind="stable").head(self.limit)
            kept = [(int(seq), int(ts), float(price), None if pd.isna(at) else int(at)) for f in (old, ticks) for seq, ts, price, at in f.itertuples(index=False)]
            self.held.put(kept)

    @staticmethod
    def _seed(entry: pd.Series) -> tuple[float, float, int]:
        mean, deviation, count = (entry[c] for c in ("seed_mean", "seed_std", "seed_count"))
        return (
            0.0 if pd.isna(mean) else float(mean),
            ema.SEED_VARIANCE if pd.isna(deviation) or deviation == 0 else float(deviation) ** 2,
            ema.SEED_COUNT if pd.isna(count) else int(count),
        )

    def _score(self, ticks: pd.DataFrame, replayed: bool, state: tuple[float, float, int], sensor: str, out: list[tuple]) -> tuple[float, float, int]:
        m, v, n = state
        for seq, ts, x in zip(ticks["seq"].tolist(), ticks["ts"].tolist(), ticks["price"].tolist(), strict=True):
            a = ema.SLOW_ALPHA if n > ema.WARMUP_COUNT else ema.FAST_ALPHA
            d = x - m
            m = a * x + (1.0 - a) * m
            v = max((1.0 - a) * (v + a * d * d), ema.VARIANCE_FLOOR)
            n += 1
            r = self.k * math.sqrt(v)
            out.append((int(seq), sensor, int(ts), x, replayed, m, v, n, m - r <= x <= m + r))
        return m, v, n


def scored_stream(events: DataFrame, limit: int = ema.HELD_LIMIT, k: float = ema.SIGMA, offsets_from: datetime | None = None) -> DataFrame:
    """Apply the hold, seed, replay and EMA rules to a keyed event stream."""
    micros = None if offsets_from is None else round(offsets_from.replace(tzinfo=UTC).timestamp() * 1_000_000)
    scores = StructType([StructField(f.name, LongType()) if f.name == "ts" else f for f in SCORED])
    made = events.groupBy("sensor_id").transformWithStateInPandas(HoldAndScore(limit, k, micros), scores, "Append", "None")
    return made.withColumn("ts", F.timestamp_micros("ts"))


def start_speed_job(
    ticks: DataFrame,
    snapshots: DataFrame,
    scores_sink: str,
    serving_sink: str,
    checkpoint: str,
    interval: str | None = None,
    model_ready_at=None,
    limit: int = ema.HELD_LIMIT,
    k: float = ema.SIGMA,
    offsets_from: datetime | None = None,
) -> StreamingQuery:
    """Run the speed path: gate, hold and replay, score, upsert accepted ticks.

    ``ticks`` is a stream of tick records (with ``ingested_at``);
    ``snapshots`` a stream of model writes.  ``model_ready_at``, when given,
    skips ticks sent before the first model existed.  See ``HoldAndScore``
    for ``offsets_from`` (UTC).
    """
    if model_ready_at is not None:
        ticks = ticks.where(F.col("ingested_at") >= F.lit(model_ready_at))
    events = tick_events(ticks).unionByName(model_events(snapshots))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, scores_sink, batch_id)
        write_batch(serving_upsert(batch.where("accepted")), serving_sink, batch_id)
        batch.unpersist()

    writer = scored_stream(events, limit, k, offsets_from).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    conf = events.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKS_DB)  # a query keeps the settings it starts with
    try:
        return with_trigger(writer, interval).start()
    finally:
        conf.set(STATE_STORE, before)


def first_write(spark: SparkSession, models: str) -> datetime | None:
    """When the first valid model write was made (UTC), or None if there is none yet."""
    written = read_parquet(spark, models, MODEL_SNAPSHOTS)
    micros = valid_writes(written).agg(F.min(F.unix_micros("written_at"))).first()[0]
    return None if micros is None else datetime(1970, 1, 1) + timedelta(microseconds=micros)


def start_topic_job(
    spark: SparkSession, deliveries: DataFrame, models: str, scores_sink: str, serving_sink: str, checkpoint: str, interval: str | None = None,
    poll_seconds: float = 10,
) -> StreamingQuery | None:
    """The speed path from the tick topic's messages to the serving table.

    ``deliveries`` is a stream of messages with their partition, offset and
    delivery time; ``models`` the folder of model writes.  Messages delivered
    before the first write are skipped for good.

    No message is taken from the topic before there is a model, so none that counts is lost: a job that runs at an
    ``interval`` waits for the first write, and one that drains what there is returns None.
    """
    while (ready := first_write(spark, models)) is None:
        if interval is None:
            return None
        time.sleep(poll_seconds)
    ticks = message_ticks(deliveries).withColumnsRenamed({"record_offset": "seq", "delivered_at": "ingested_at"})
    writes = spark.readStream.schema(MODEL_SNAPSHOTS).parquet(models)
    return start_speed_job(ticks, writes, scores_sink, serving_sink, checkpoint, interval, offsets_from=ready)


def read_topic_serving(spark: SparkSession, scores_sink: str) -> DataFrame:
    """Per (sensor, millisecond) the accepted message scored last, with the sensor's state after it."""
    accepted = read_scores(spark, scores_sink).where("accepted").withColumn("ts", F.date_trunc("millisecond", "ts"))
    last = accepted.groupBy("sensor_id", "ts").agg(F.max(F.struct("seq", "price", "mean", "variance")).alias("w"))
    return last.select("sensor_id", "ts", "w.price", F.col("w.seq").alias("record_offset"), "w.mean", "w.variance")


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    """Every scored tick."""
    return read_batches(spark, sink, SCORED).drop("batch_id")


def read_serving(spark: SparkSession, sink: str) -> DataFrame:
    """The serving table: per (sensor, millisecond) the accepted tick with the greatest seq."""
    rows = read_batches(spark, sink, SERVING)
    best = rows.groupBy("sensor_id", "ts").agg(F.max_by(F.struct("price", "seq"), "seq").alias("w"))
    return best.select("sensor_id", "ts", F.col("w.price").alias("price"), F.col("w.seq").alias("seq"))
