"""Checks of what was sent, landed and published against each other.

* gaps in the offsets of stored topics;
* landed events against the producers that can have sent them;
* published window totals against a recount of the input topic;
* correction records for windows that lost late events;
* clients that are counted apart only because of their spelling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from event_tally.functions.classes import COUNTED_CLASSES
from event_tally.operators.late import expired
from event_tally.operators.prefix import running_max
from event_tally.operators.updates import latest_per_key
from event_tally.operators.windows import WindowSpec, assign_windows, class_totals, count_classes, format_bounds
from event_tally.plans.batch_counts import client_class_totals
from event_tally.plans.late_replay import timed_items
from event_tally.plans.records import surviving_pairs
from event_tally.plans.settings import check_producers
from event_tally.session import run_dir, written
from event_tally.sources import codec
from event_tally.sources.registry import Registry
from event_tally.sources.tables import read_table

TOTALS = [col for _, col in COUNTED_CLASSES]
WINDOW_KEY = ["name", "window_start_ms", "window_stop_ms"]
RESULT_KEY = ["name", "window_start", "window_stop"]
#: Offsets of one bitmap, the size of Spark's bitmap functions.
BITMAP = 32_768
#: Event time that one task looks up together, in microseconds.
TIME_BLOCK_US = 3_600_000_000
#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Every unbroken run of missing offsets in a partition, with the times around it.

    Each block of offsets is first reduced to a bitmap and its two ends.  Gaps
    between blocks come from the ends; only blocks whose bitmap has holes look at
    their records again.
    """
    place = ["topic", "partition"]
    rows = records.select(*place, "offset", "broker_time", F.expr(f"offset div {BITMAP}").alias("block"))
    end = F.struct("offset", "broker_time")
    blocks = written(rows.groupBy(*place, "block").agg(
        F.min(end).alias("first"), F.max(end).alias("last"),
        F.bitmap_count(F.bitmap_construct_agg(F.col("offset") % BITMAP)).alias("present")), "offset_gaps")
    before = F.lag("last").over(Window.partitionBy(*place).orderBy("block"))
    between = blocks.select(*place, before.alias("a"), F.col("first").alias("b"))
    holed = blocks.where(F.col("last.offset") - F.col("first.offset") + 1 > F.col("present")).select(*place, "block")
    previous = F.lag(end).over(Window.partitionBy(*place, "block").orderBy("offset"))
    inside = rows.join(holed, [*place, "block"], "left_semi").select(*place, previous.alias("a"), end.alias("b"))
    first, last = F.col("a.offset") + 1, F.col("b.offset") - 1
    return between.unionByName(inside).where(first <= last).select(
        *place, first.alias("first_offset"), last.alias("last_offset"), (last - first + 1).alias("records"),
        F.col("a.broker_time").alias("time_before"), F.col("b.broker_time").alias("time_after"))


def missing_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that never reached the stored topics, to know what to fetch again."""
    return offset_gaps(read_table(spark, tables_dir, "topic_records"))


def delivery(configs: DataFrame, events: DataFrame) -> DataFrame:
    """Planned and landed events per client, and those that no producer can have sent.

    A producer sends values below its largest from its start on.  The largest
    value that any of a client's producers sends at a time is a staircase over
    their starts; each event looks up its step instead of meeting all producers.
    """
    usable = configs.join(check_producers(configs).where("valid AND event_count > 0").select("producer_id", "effective_max_value"), "producer_id")
    producers = usable.select("topic", F.col("client_id").alias("name"), F.unix_micros("start_time").alias("at"), F.col("effective_max_value").alias("below"), "event_count")
    landed = events.where("name IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL").dropDuplicates(["topic", "partition", "offset"])
    landed = landed.select("topic", "name", F.unix_micros("event_time").alias("at"), "value")
    both = producers.unionByName(landed, allowMissingColumns=True)
    reached = running_max(both, ["topic", "name"], "at", F.expr(f"`at` div {TIME_BLOCK_US}"), "below", "reach")
    is_event = F.col("below").isNull()
    can_be_sent = F.coalesce((F.col("value") >= 0) & (F.col("value") < F.col("reach")), F.lit(False))
    counted = reached.groupBy("topic", "name").agg(
        F.count_if(~is_event).alias("producers"), F.coalesce(F.sum("event_count"), F.lit(0)).alias("planned"),
        F.count_if(is_event).alias("landed"), F.count_if(is_event & ~can_be_sent).alias("untraced"))
    return counted.select("topic", "name", "producers", "planned", "landed", F.greatest(F.col("planned") - F.col("landed"), F.lit(0)).alias("missing"), "untraced")


def producer_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generator's plans against the landed events, per client."""
    return delivery(read_table(spark, tables_dir, "producer_configs"), read_table(spark, tables_dir, "input_events"))


def audited_totals(records: DataFrame, registry: Registry) -> DataFrame:
    """Totals recounted from the input topic beside those that the output topic says.

    A record of either topic counts once, however often it was delivered.
    """
    pairs = surviving_pairs(codec.decode_input_records(records, registry), distinct=True)
    recounted = format_bounds(count_classes(pairs, WINDOW_KEY)).select(*RESULT_KEY, F.struct(*TOTALS).alias("counted"))
    latest = latest_per_key(codec.decode_output_records(records, registry).where("status = 'ok'"))
    said = latest.groupBy(*RESULT_KEY).agg(*[F.sum(c).alias(c) for c in TOTALS]).select(*RESULT_KEY, F.struct(*TOTALS).alias("said"))
    status = (
        F.when(F.col("said").isNull(), "unpublished").when(F.col("counted").isNull(), "unexplained")
        .when(F.col("said") == F.col("counted"), "equal").otherwise("different")
    )
    return recounted.join(said, RESULT_KEY, "full").select(
        *RESULT_KEY, "counted.*", *[F.col(f"said.{c}").alias(f"published_{c}") for c in TOTALS], status.alias("status"))


def published_totals_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every published window total is what its input records give."""
    return audited_totals(read_table(spark, tables_dir, "topic_records"), Registry.load(spark, tables_dir))


def corrections(timed: DataFrame, spec: WindowSpec = WindowSpec(), grace_ms: int | None = None) -> DataFrame:
    """Full totals, as framed records too, of each window that lost late events.

    ``timed`` are counted items with their partition's stream time.  Kept and
    dropped pairs of a window are counted in one aggregate.
    """
    late = expired(grace=spec.default_grace_ms() if grace_ms is None else grace_ms)
    pairs = assign_windows(timed.select("name", "event_ms", "stream_ms", "class"), spec).withColumn("late", late)
    lost = [F.count_if(F.col("late") & (F.col("class") == label)).alias(f"late_{c}") for label, c in COUNTED_CLASSES]
    totals = pairs.groupBy(*WINDOW_KEY).agg(*class_totals(), *lost, F.bool_or("late").alias("any_late")).where("any_late")
    framed = codec.encode_window_totals(format_bounds(totals))
    return framed.select(*RESULT_KEY, *TOTALS, *[f"late_{c}" for c in TOTALS], F.col("out_key").alias("key"), F.col("out_value").alias("value"))


def late_totals_correction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correction records for every 20 s window that the default grace took events from.

    Writes them under ``out_dir``, ready for the output topic, and returns them.
    """
    out = out_dir or run_dir(spark, "late_totals_correction")
    corrections(timed_items(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def client_of(name: str) -> str:
    """The client behind a spelling: composed, without outer white space, case folded, composed again."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).strip(WHITE_SPACE).casefold())


def split_client_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names whose client has other spellings too, with each one's totals.

    Names are counted first, so only one row per name is normalised.
    """
    @F.pandas_udf("string")
    def client(names: pd.Series) -> pd.Series:
        return names.map(client_of)

    named = written(client_class_totals(spark, tables_dir).select(client("name").alias("client"), "name", *TOTALS), "client_names")
    several = named.groupBy("client").count().where("count > 1").select("client")
    return named.join(several, "client", "left_semi")
