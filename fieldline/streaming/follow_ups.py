"""Events of a user that follow one another within a limit, matched while they stream in.

Each batch is joined with the earlier events that can still match, which are kept beside the
stream's own progress, in a folder of the batch's number, so a batch that runs again finds
what it found before. Users are cut into time slots as long as the limit: an event that may
close what another opened is dealt to its own slot and the one before, where all openings
that it can reach lie. A busy user is thus spread over many tasks. The clock is the latest
arrival: events are read in its order, and one that arrives more than ``GRACE_SECONDS`` after
its time is ignored. So it is known when nothing can match an event any more, and it is
forgotten then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldline.streaming.batches import BatchLog

GRACE_SECONDS = 4 * 86_400
MICROS = 1_000_000


class FollowUps:
    """Matches ``opening`` actions with ``closing`` ones of the same user, at most the limit later."""

    def __init__(self, checkpoint: str, opening: str, closing: str, limit_seconds: int):
        self.kept = BatchLog(f"{checkpoint.rstrip('/')}/events")
        self.opening, self.closing, self.limit = opening, closing, limit_seconds * MICROS

    def _add(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
        """All events that this batch can match, and the clock before it.

        Copies are left out. ``new`` marks the events of this batch. Every event moves the clock,
        the latest ``last``, so those that match nothing are kept as one row without a time.
        """
        arrived, ts = F.unix_micros("arrived_at"), F.unix_micros("ts")
        wanted = F.col("action").isin(self.opening, self.closing) & F.col("user_key").isNotNull() & (arrived <= ts + GRACE_SECONDS * MICROS)
        event = {"event_id": F.col("event_id"), "user_key": F.col("user_key"), "opens": F.col("action") == self.opening, "ts": ts}
        events = batch.select(
            *(F.when(wanted, value).alias(name) for name, value in event.items()),
            arrived.alias("arrived"), arrived.alias("last"), F.lit(True).alias("new"),
        )
        before = self.kept.batch(batch.sparkSession, batch_id - 1)
        passed = None if before is None else self._clock(before)
        if before is not None:
            if passed is not None:
                before = before.where(F.col("ts").isNull() | (F.col("ts") + self.limit + GRACE_SECONDS * MICROS >= passed))
            events = events.unionByName(before.withColumn("new", F.lit(False)))
        once = events.groupBy(*event).agg(F.min("arrived").alias("arrived"), F.max("last").alias("last"), F.min("new").alias("new"))
        self.kept.write(once, batch_id)
        return self.kept.batch(batch.sparkSession, batch_id), passed

    @staticmethod
    def _clock(events: DataFrame) -> int | None:
        return events.agg(F.max("last")).first()[0]

    def _sides(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Openings and closings, to be joined by user and slot."""
        slot = F.floor(F.col("ts") / F.lit(self.limit))
        opened = events.where("opens").withColumn("slot", slot).alias("o")
        closed = events.where("NOT opens").withColumn("slot", F.explode(F.array(slot, slot - 1))).alias("c")
        return opened, closed

    def pairs(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Each opening with each later closing event that meet in this batch."""
        opened, closed = self._sides(self._add(batch, batch_id)[0])
        near = F.expr(f"c.ts > o.ts AND c.ts <= o.ts + {self.limit} AND (o.new OR c.new)")
        same = (F.col("o.user_key") == F.col("c.user_key")) & (F.col("o.slot") == F.col("c.slot"))
        return opened.join(closed, same & near).select(
            F.col("o.event_id").alias("open_id"), F.col("c.event_id").alias("close_id"), "o.user_key",
            F.timestamp_micros("o.ts").alias("opened"), F.timestamp_micros("c.ts").alias("closed"),
        )

    def unanswered(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Each opening that falls due in this batch and that no closing event followed in time.

        It is due once the limit has passed, or when it arrives if that is later; what arrives
        after that does not count.
        """
        events, passed = self._add(batch, batch_id)
        opened, closed = self._sides(events)
        opened = opened.withColumn("due", F.greatest(F.col("ts") + self.limit, "arrived")).where(F.col("due") <= F.lit(self._clock(events)))
        if passed is not None:
            opened = opened.where(F.col("new") | (F.col("due") > passed))
        in_time = F.expr(f"c.ts >= o.ts AND c.ts <= o.ts + {self.limit} AND c.arrived <= o.due")
        same = (F.col("o.user_key") == F.col("c.user_key")) & (F.col("o.slot") == F.col("c.slot"))
        return opened.alias("o").join(closed, same & in_time, "left_anti").select(
            F.col("event_id").alias("open_id"), "user_key",
            F.timestamp_micros("ts").alias("opened"), F.timestamp_micros("due").alias("due"),
        )
