"""Structured Streaming jobs over the live tracker feed.

The feed is read as an unbounded stream of Parquet files in arrival order.
Every query keeps a checkpoint in the cluster's shared folder, so a stopped
job resumes at the first unprocessed file, and each sink is idempotent per
micro-batch: the file sink commits through its own log, and foreachBatch
sinks write a version named after the batch id and read the state from
before it, so a replayed batch is neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.channels import channel
from journey_attribution.functions.identity import customer_id
from journey_attribution.functions.timeparts import utc_hour
from journey_attribution.operators import events as ev
from journey_attribution.sources.store import TableStore
from journey_attribution.sources.tables import WEB_EVENTS_SCHEMA
from journey_attribution.streaming.state import AttributionState
from journey_attribution.operators.channels import COUNT_KEYS

LATE_AFTER_SECONDS = 6 * 3600


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*", bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The tracker feed as a stream: Parquet files arriving in ``folder``.

    ``file_glob`` picks the feed's files when the folder holds other tables.
    A micro-batch takes files up to ``bytes_per_batch``, one at least: jobs that
    keep tables rewrite parts of them in every batch, however few rows came.
    """
    return (spark.readStream.schema(WEB_EVENTS_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
            .option("pathGlobFilter", file_glob).parquet(folder))


def run_until_caught_up(writer) -> None:
    """Process everything available now, in as many micro-batches as needed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def batch_run_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


def start_dedupe(events: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Emit each event_id once, at its first copy in the order of files and rows.

    A re-send may come at any time, so emitted ids never expire: each
    micro-batch reduces its own copies and leaves out the ids that earlier
    batches have stored. A replayed batch replaces what it stored before.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(batch_id)
        first = batch.groupBy("event_id").agg(F.min_by("collector_tstamp", "position").alias("collector_tstamp"))
        known = deduplicated_events(store, run_id).select("event_id")
        store.write(f"events/{run_id}", first.join(known, "event_id", "left_anti"), run_id)

    position = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    run_until_caught_up(events.select("event_id", "collector_tstamp", position.alias("position"))
                        .writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint))


def deduplicated_events(store: TableStore, before: str | None = None) -> DataFrame:
    """Events emitted by all micro-batches, or by those before one."""
    paths = [store.current_path(name) for name in store.names("events")
             if before is None or name.rsplit("/", 1)[-1] < before]
    schema = "event_id string, collector_tstamp timestamp"
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def start_conversions(events: DataFrame, cfg: AttributionConfig, table_path: str, checkpoint: str) -> None:
    """Append each arriving conversion, once per arriving copy."""
    conv = ev.conversions_by_customer_id(events, cfg)
    run_until_caught_up(conv.writeStream.format("parquet").outputMode("append")
                        .option("path", table_path).option("checkpointLocation", checkpoint))


def start_touch_upkeep(events: DataFrame, state: AttributionState, checkpoint: str,
                       counts: TableStore | None = None) -> None:
    """Merge each micro-batch into the stored touches (and paths, if kept).

    With ``counts``, the channel breakdown is kept current too: each batch
    adds the counts of its merged buckets and takes away those of the rows
    they replaced.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(batch_id)
        state.apply(batch, run_id, F.lit(str(batch_id)), [str(batch_id)])
        state.manifest.finish(run_id)
        if counts is not None:
            update_channel_counts(counts, state, run_id)

    run_until_caught_up(events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


COUNTS_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("number_of_events", T.LongType()),
])


def update_channel_counts(counts: TableStore, state: AttributionState, run_id: str) -> None:
    before, after = state.last_touch_change

    def tally(rows: DataFrame, sign: int) -> DataFrame:
        return (ev.label_touches(rows.drop("chunk"), customer_id()).groupBy(*COUNT_KEYS)
                .agg((F.count(F.lit(1)) * sign).alias("number_of_events")))

    spark = counts.spark
    old = counts.read("channel_counts", before=run_id) if counts.exists("channel_counts", run_id) \
        else spark.createDataFrame([], COUNTS_SCHEMA)
    merged = (old.unionByName(tally(after, 1)).unionByName(tally(before, -1))
              .groupBy(*COUNT_KEYS).agg(F.sum("number_of_events").cast("bigint").alias("number_of_events"))
              .where(F.col("number_of_events") != 0))
    counts.write("channel_counts", merged, run_id)


HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("on_time", T.LongType()),
    T.StructField("late", T.LongType()),
])


def timed_views(events: DataFrame) -> DataFrame:
    """Page views with hour, channel and whether they arrived late."""
    delay = F.unix_micros("collector_tstamp") - F.unix_micros("derived_tstamp")
    views = events.where((F.col("event") == "page_view") & F.col("derived_tstamp").isNotNull())
    return views.select("*",
                        utc_hour("derived_tstamp").alias("hour"),
                        channel().alias("channel"),
                        (delay > LATE_AFTER_SECONDS * 1_000_000).alias("is_late"))


def start_hourly_touches(events: DataFrame, counts: TableStore, late_path: str, checkpoint: str) -> None:
    """Hourly on-time and late view counts per channel; late rows to a side table.

    The running counts live in Spark's state store; each batch's updated
    groups are upserted into the stored table.
    """
    views = timed_views(events)
    late = views.where(F.col("is_late")).drop("is_late")
    run_until_caught_up(late.writeStream.format("parquet").option("path", late_path)
                        .option("checkpointLocation", checkpoint + "/late"))
    agg = views.groupBy("hour", "channel").agg(
        F.sum(F.when(~F.col("is_late"), 1).otherwise(0)).cast("bigint").alias("on_time"),
        F.sum(F.when(F.col("is_late"), 1).otherwise(0)).cast("bigint").alias("late"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(batch_id)
        spark = batch.sparkSession
        old = counts.read("hourly_channel_touches", before=run_id) \
            if counts.exists("hourly_channel_touches", run_id) else spark.createDataFrame([], HOURLY_SCHEMA)
        keep = old.join(batch.select("hour", "channel"), ["hour", "channel"], "left_anti")
        counts.write("hourly_channel_touches", keep.unionByName(batch.select(*HOURLY_SCHEMA.fieldNames())), run_id)

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(upsert)
                        .option("checkpointLocation", checkpoint + "/counts"))
