"""Event time for streams whose source ends.

A watermark moves with the events, so what waits for a later moment would wait
for ever behind the last one.  A clock stream beside the events tells that time
runs on: one tick ends all sessions and timers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AT = "event_time"

# Later than any event.
END_OF_TIME = "9000-01-01 00:00:00"


def event_time(wall_clock: Column) -> Column:
    """A wall-clock time as the instant that watermarks need, the same in every session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock))


def with_clock(events: DataFrame, clock: str, delay: str) -> DataFrame:
    """Events with a watermark that also follows the ticks under the path ``clock``.

    A tick is a row with nothing but its ``event_time``.
    """
    ticks = events.sparkSession.readStream.schema(f"{AT} timestamp").parquet(f"{clock}*")
    return events.unionByName(ticks, allowMissingColumns=True).withWatermark(AT, delay)


def run_to_the_end(spark: SparkSession, clock: str, start: Callable[[], StreamingQuery]) -> None:
    """Process what the sources hold, then let time run on until nothing waits any more."""
    start().awaitTermination()
    tick = spark.sql("SELECT 1").select(event_time(F.lit(END_OF_TIME).cast("timestamp_ntz")).alias(AT))
    tick.write.mode("overwrite").parquet(clock)
    start().awaitTermination()
