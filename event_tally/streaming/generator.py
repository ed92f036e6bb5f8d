"""The event generator as a continuous source.

A ``rate-micro-batch`` source supplies one tick per micro-batch; micro-batch
``k`` emits sequence numbers ``k*R+1 .. (k+1)*R`` of every producer that
has them (``R`` = ``events_per_batch``), so each producer's events appear in
sequence order across batches.  Values and gaps are the same seeded draws as
the batch generator, so the stream and the batch table agree row for row.

Event times need the sum of all earlier gaps: each batch reads the
per-producer elapsed time committed by the previous batch, adds a running
sum over its own rows (at most ``R`` per producer, in one window partition
per producer), and commits the new elapsed time.  Output and state are
written to ``.../batch_id=<k>``; the source's offsets live in the streaming
checkpoint, so a stopped run resumes at the next batch without gaps or
repeats, and a replayed batch rewrites the same files.

:class:`TimeSliceGeneratorStream` emits in event-time order instead: each
micro-batch holds every producer's events of the next non-empty slice of
event time, the way concurrently running producers fill a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from event_tally.operators.prefix import running_counts
from event_tally.plans.generated import encode_generated
from event_tally.session import run_dir, written
from event_tally.sources import fs
from event_tally.sources.generator import DEFAULT_SEED, event_columns, valid_producers, with_draws
from event_tally.sources.tables import read_table
from event_tally.streaming.runner import read_batches

EVENTS_PER_BATCH = 100_000
# Partitions of the topic the generator writes framed records to.
TOPIC_PARTITIONS = 8
# Offsets reserved per micro-batch and partition of that topic.
OFFSETS_PER_BATCH = 1 << 32
# Seconds of event time whose records one task puts in order.
ORDER_BLOCK_S = 60
ELAPSED_SCHEMA = "producer_id bigint, elapsed bigint"


class GeneratorStream:
    """Emit producers' synthetic events over micro-batches."""

    def __init__(self, spark: SparkSession, configs: DataFrame, out_dir: str, seed: int = DEFAULT_SEED,
                 events_per_batch: int = EVENTS_PER_BATCH, topic_dir: str | None = None,
                 topic_partitions: int = TOPIC_PARTITIONS):
        self.spark = spark
        self.producers = valid_producers(configs)
        self.out_dir = out_dir.rstrip("/")
        self.seed = seed
        self.per_batch = int(events_per_batch)
        self.topic_dir = topic_dir.rstrip("/") if topic_dir else None
        self.topic_partitions = topic_partitions

    def batches_needed(self) -> int:
        """Micro-batches until every producer is done (one small aggregate)."""
        most = self.producers.agg(F.max("event_count")).collect()[0][0] or 0
        return -(-int(most) // self.per_batch)

    def _committed(self, name: str) -> list[int]:
        out = []
        for entry in fs.list_children(self.spark, f"{self.out_dir}/{name}"):
            if entry.startswith("batch_id=") and fs.exists(self.spark, f"{self.out_dir}/{name}/{entry}/_SUCCESS"):
                out.append(int(entry.split("=", 1)[1]))
        return sorted(out)

    def _elapsed_before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return self.spark.createDataFrame([], ELAPSED_SCHEMA)
        return self.spark.read.schema(ELAPSED_SCHEMA).parquet(f"{self.out_dir}/state/batch_id={batch_id - 1}")

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        lo = batch_id * self.per_batch + 1
        rows = (
            self.producers.where(F.col("event_count") >= lo)
            .withColumn("seq", F.explode(F.sequence(
                F.lit(lo).cast("bigint"), F.least(F.lit(lo + self.per_batch - 1).cast("bigint"), F.col("event_count")))))
        )
        drawn = with_draws(rows, self.seed)
        order = Window.partitionBy("producer_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        timed = written(
            drawn.join(self._elapsed_before(batch_id), "producer_id", "left")
            .withColumn("elapsed", F.coalesce(F.col("elapsed"), F.lit(0)) + F.sum("gap").over(order)), "generator")
        events = event_columns(timed)
        events.write.mode("overwrite").parquet(f"{self.out_dir}/events/batch_id={batch_id}")
        if self.topic_dir:
            self._topic_records(events, batch_id).write.mode("overwrite").parquet(
                f"{self.topic_dir}/batch_id={batch_id}")
        timed.groupBy("producer_id").agg(F.max_by("elapsed", "seq").alias("elapsed")) \
            .write.mode("overwrite").parquet(f"{self.out_dir}/state/batch_id={batch_id}")

    def _topic_records(self, events: DataFrame, batch_id: int) -> DataFrame:
        """The batch's events as framed ``keyed-events`` records, keyed by client.

        A client always maps to the same partition; offsets continue across
        batches (each batch owns a fixed offset range per partition) and
        follow event time within a batch.  The broker time is the event time
        (create-time records).
        """
        keyed = events.withColumn("partition", F.pmod(F.hash("name"), F.lit(self.topic_partitions)).cast("int"))
        placed = running_counts(keyed, ["partition"], ["event_time", "producer_id", "seq"],
                                F.expr(f"unix_seconds(event_time) div {ORDER_BLOCK_S}"), {"place": F.lit(1)})
        with_offset = placed.withColumn(
            "offset", F.lit(batch_id * OFFSETS_PER_BATCH).cast("bigint") + F.col("place") - 1)
        return encode_generated(with_offset, "partition", "offset", "event_time").select(
            F.lit("keyed-events").alias("topic"), "partition", "offset", "key", "value",
            F.col("event_time").alias("broker_time"), F.lit(0).alias("timestamp_type"),
        )

    def _done(self, target: int) -> bool:
        done = self._committed("state")
        return target == 0 or (bool(done) and done[-1] >= target - 1)

    def run(self, max_batches: int | None = None) -> None:
        """Run (or resume) until every producer is done, or ``max_batches`` more batches ran."""
        needed = self.batches_needed()
        done = self._committed("state")
        start = (done[-1] + 1) if done else 0
        target = needed if max_batches is None else min(needed, start + max_batches)
        tick_until(self, lambda: self._done(target))

    def events(self) -> DataFrame:
        """Every event emitted so far."""
        got = read_batches(self.spark, f"{self.out_dir}/events")
        if got is None:
            return self.spark.createDataFrame(
                [], "producer_id bigint, seq bigint, name string, value int, event_time timestamp")
        return got.drop("batch_id")


def synthetic_event_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           seed: int = DEFAULT_SEED, events_per_batch: int = EVENTS_PER_BATCH) -> DataFrame:
    """Emit every producer's stand-in events as a stream; returns all emitted events."""
    out = out_dir or run_dir(spark, "generator_stream")
    gen = GeneratorStream(spark, read_table(spark, tables_dir, "producer_configs"), out, seed, events_per_batch)
    gen.run()
    return gen.events()


def tick_until(handler, finished) -> None:
    """Feed ``handler`` one rate-source tick per micro-batch until ``finished()``.

    Each trigger run takes the source's next tick and ends by itself, so the
    query is never interrupted in the middle of a batch; offsets live in the
    handler's checkpoint, so a later call continues with the next tick.
    """
    spark = handler.spark
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    while not finished():
        query = (
            ticks.writeStream.foreachBatch(handler)
            .option("checkpointLocation", f"{handler.out_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"generator stream failed: {query.exception()}")


SLICE_STATE_SCHEMA = "producer_id bigint, last_seq bigint, elapsed bigint"
PROGRESS_SCHEMA = "slice bigint, remaining bigint"
# Most candidate events drawn per producer in one pass over a slice.
MAX_CANDIDATES = 1_000_000


class TimeSliceGeneratorStream(GeneratorStream):
    """Emit synthetic events slice by slice of event time.

    Micro-batch ``k`` covers the slice ``[T0 + s*w, T0 + (s+1)*w)`` for the
    next slice ``s`` that holds an event (``w`` = ``slice_ms``; ``T0`` the
    earliest start, aligned to ``w``).  Per producer the state holds the
    last emitted ``seq`` and its elapsed time.  A pass draws a bounded run of
    candidate events after the last one and keeps those inside the slice;
    producers whose candidates all fit get another pass.  Values, gaps and
    times equal the batch generator's.
    """

    def __init__(self, spark: SparkSession, configs: DataFrame, out_dir: str, seed: int = DEFAULT_SEED,
                 slice_ms: int = 86_400_000, topic_dir: str | None = None,
                 topic_partitions: int = TOPIC_PARTITIONS):
        super().__init__(spark, configs, out_dir, seed, 1, topic_dir, topic_partitions)
        self.slice_ms = int(slice_ms)
        first = self.producers.agg(F.min(F.unix_millis("start_time"))).collect()[0][0]
        self.origin = 0 if first is None else (int(first) // self.slice_ms) * self.slice_ms

    def _state_before(self, batch_id: int) -> tuple[DataFrame, int]:
        if batch_id == 0:
            initial = self.producers.select("producer_id", F.lit(0).cast("bigint").alias("last_seq"),
                                            F.lit(0).cast("bigint").alias("elapsed"))
            return initial, -1
        path = f"{self.out_dir}/state/batch_id={batch_id - 1}"
        state = self.spark.read.schema(SLICE_STATE_SCHEMA).parquet(path)
        progress = self.spark.read.schema(PROGRESS_SCHEMA).parquet(
            f"{self.out_dir}/progress/batch_id={batch_id - 1}").collect()
        return state, int(progress[0]["slice"])

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        state, last_slice = self._state_before(batch_id)
        producers = self.producers.join(state, "producer_id").withColumn(
            "next_ms", F.unix_millis("start_time") + F.col("elapsed"))
        pending = producers.where(F.col("last_seq") < F.col("event_count"))
        earliest = pending.agg(F.min("next_ms")).collect()[0][0]
        if earliest is None:
            self._write_progress(batch_id, last_slice, 0)
            state.write.mode("overwrite").parquet(f"{self.out_dir}/state/batch_id={batch_id}")
            return
        current = max(last_slice + 1, (int(earliest) - self.origin) // self.slice_ms)
        end_ms = self.origin + (current + 1) * self.slice_ms
        expected_gap = F.greatest((F.col("effective_max_delay_ms") - 1) / 2, F.lit(1))
        budget = F.least(F.col("event_count") - F.col("last_seq"), F.lit(MAX_CANDIDATES),
                         (F.lit(1.5 * self.slice_ms) / expected_gap).cast("bigint") + 64)
        active = pending.where(F.col("next_ms") < end_ms)
        passes = 0
        while True:
            candidates = (
                active.withColumn("budget", budget)
                .withColumn("seq", F.explode(F.sequence(F.col("last_seq") + 1, F.col("last_seq") + F.col("budget"))))
            )
            order = Window.partitionBy("producer_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
            timed = (
                with_draws(candidates, self.seed)
                .withColumn("elapsed", F.col("elapsed") + F.sum("gap").over(order))
                .withColumn("event_ms", F.unix_millis("start_time") + F.col("elapsed"))
            )
            kept = timed.where(F.col("event_ms") < end_ms)
            part = f"{self.out_dir}/events/batch_id={batch_id}/pass={passes}"
            event_columns(kept).write.mode("overwrite").parquet(part)
            emitted = self.spark.read.parquet(part)
            reached = emitted.groupBy("producer_id").agg(F.max("seq").alias("reached"))
            progressed = (
                active.join(reached, "producer_id", "left")
                .withColumn("reached", F.coalesce(F.col("reached"), F.col("last_seq")))
            )
            again = written(progressed.where(
                (F.col("reached") == F.col("last_seq") + budget) & (F.col("reached") < F.col("event_count"))
            ).select("producer_id"), "generator")
            advanced = (
                emitted.groupBy("producer_id").agg(F.max_by(
                    F.unix_micros("event_time"), "seq").alias("last_us"), F.max("seq").alias("new_seq"))
                .join(self.producers.select("producer_id", "start_time"), "producer_id")
                .select("producer_id", "new_seq",
                        ((F.col("last_us") - F.unix_micros("start_time")) / 1000).cast("bigint").alias("new_elapsed"))
            )
            state = (
                state.join(advanced, "producer_id", "left")
                .select("producer_id",
                        F.coalesce(F.col("new_seq"), F.col("last_seq")).alias("last_seq"),
                        F.coalesce(F.col("new_elapsed"), F.col("elapsed")).alias("elapsed"))
            )
            state.write.mode("overwrite").parquet(f"{self.out_dir}/state_pass/batch_id={batch_id}/pass={passes}")
            state = self.spark.read.schema(SLICE_STATE_SCHEMA).parquet(
                f"{self.out_dir}/state_pass/batch_id={batch_id}/pass={passes}")
            passes += 1
            if again.isEmpty():
                break
            active = (
                self.producers.join(state, "producer_id").join(again, "producer_id", "left_semi")
                .withColumn("next_ms", F.unix_millis("start_time") + F.col("elapsed"))
            )
        remaining = self.producers.join(state, "producer_id").where(
            F.col("last_seq") < F.col("event_count")).count()
        if self.topic_dir:
            events = self.spark.read.parquet(f"{self.out_dir}/events/batch_id={batch_id}").drop("pass")
            self._topic_records(events, batch_id).write.mode("overwrite").parquet(
                f"{self.topic_dir}/batch_id={batch_id}")
        self._write_progress(batch_id, current, remaining)
        state.write.mode("overwrite").parquet(f"{self.out_dir}/state/batch_id={batch_id}")

    def _write_progress(self, batch_id: int, current: int, remaining: int) -> None:
        self.spark.createDataFrame([(current, remaining)], PROGRESS_SCHEMA).write.mode("overwrite").parquet(
            f"{self.out_dir}/progress/batch_id={batch_id}")

    def finished(self) -> bool:
        """True once every producer has emitted all its events."""
        return self._finished()

    def _finished(self) -> bool:
        done = self._committed("state")
        if not done:
            return False
        rows = self.spark.read.schema(PROGRESS_SCHEMA).parquet(
            f"{self.out_dir}/progress/batch_id={done[-1]}").collect()
        return bool(rows) and rows[0]["remaining"] == 0

    def run(self, max_batches: int | None = None) -> None:
        """Run (or resume) until every producer is done, or ``max_batches`` more batches ran."""
        start = len(self._committed("state"))
        limit = None if max_batches is None else start + max_batches
        tick_until(self, lambda: self._finished() or (limit is not None and len(self._committed("state")) >= limit))

    def events(self) -> DataFrame:
        got = read_batches(self.spark, f"{self.out_dir}/events")
        if got is None:
            return super().events()
        return got.drop("batch_id", "pass")
