"""The exponentially weighted filter on a tick stream.

Every micro-batch is scored by the batch operator, which splits a hot sensor
over many tasks, and leaves the state of all sensors as a table of its own.
The next one starts from there, so the scores are those of a single run over
all ticks in arrival order, however the stream is cut and wherever it restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pricepulse.operators import ema
from pricepulse.sources import writes
from pricepulse.sources.landed import scorable
from pricepulse.streaming.sinks import read_batches, with_trigger, write_batch

STATE = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("mean", DoubleType()),
        StructField("variance", DoubleType()),
        StructField("count", LongType()),
    ]
)


def start_scoring(
    ticks: DataFrame, entries: DataFrame, sink: str, checkpoint: str, interval: str | None = None, k: float = ema.SIGMA
) -> StreamingQuery:
    """Score a stream of canonical ticks that come in ``seq`` order, each once.

    ``entries`` are the model entries that seed sensors without state (see
    ``ema.seed_ema_state``); sensors in neither give no rows.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = writes.read_latest(spark, f"{sink}/state", STATE, before=batch_id)
        seeds = ema.seed_ema_state(entries, existing=state)
        write_batch(ema.ema_scores(scorable(batch), seeds, k=k, order=("seq",)), f"{sink}/scores", batch_id)
        scored = writes.read(spark, f"{sink}/scores", ema.SCORES, names=[str(batch_id)])
        last = scored.groupBy("sensor_id").agg(F.max_by(F.struct("mean", "variance", "count"), "seq").alias("s")).select("sensor_id", "s.*")
        write_batch(last.unionByName(state.join(last, "sensor_id", "left_anti")), f"{sink}/state", batch_id)

    return with_trigger(ticks.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint), interval).start()


def read_scored(spark: SparkSession, sink: str) -> DataFrame:
    """Every scored tick with the state after it."""
    return read_batches(spark, f"{sink}/scores", ema.SCORES).drop("batch_id")
