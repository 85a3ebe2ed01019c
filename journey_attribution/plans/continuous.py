"""Streaming and incremental jobs over a folder of raw tables.

Each job keeps its checkpoints and tables in its own folder below the
cluster's shared folder, named after the job and the input folder, so
running it again resumes where the last run stopped.
"""

from __future__ import annotations

import hashlib
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from journey_attribution.plans.jobs import SHOP
from journey_attribution.session import shared_dir
from journey_attribution.sources import tables as src
from journey_attribution.sources.store import TableStore
from journey_attribution.streaming import feeds
from journey_attribution.streaming.state import AttributionState, arrivals
from journey_attribution.streaming.stitching import StitchedHistory

BUCKETS = 16
#: Arrival dates that one run merges at most.
BACKLOG_DAYS = 30


def job_folder(spark: SparkSession, job: str, base_dir: str) -> str:
    digest = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/journey_attribution/continuous/{job}-{digest}"


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.event_stream(spark, *src.table_files(spark, base_dir, "web_events"))


def streaming_dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live feed with re-sends dropped: each event_id once, at its first copy."""
    root = job_folder(spark, "streaming_dedupe_events", base_dir)
    store = TableStore(spark, f"{root}/tables")
    feeds.start_dedupe(_feed(spark, base_dir), store, f"{root}/checkpoint")
    return feeds.deduplicated_events(store)


def streaming_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions appended from the live feed as they arrive."""
    root = job_folder(spark, "streaming_conversions", base_dir)
    feeds.start_conversions(_feed(spark, base_dir), SHOP, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def _state(spark: SparkSession, root: str, with_paths: bool) -> AttributionState:
    return AttributionState(TableStore(spark, f"{root}/tables"), SHOP, BUCKETS, with_paths)


def streaming_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touches kept current from the live feed; late earlier views replace first views."""
    root = job_folder(spark, "streaming_sessions", base_dir)
    state = _state(spark, root, with_paths=False)
    feeds.start_touch_upkeep(_feed(spark, base_dir), state, f"{root}/checkpoint")
    return state.sessions()


def streaming_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel traffic breakdown kept current from the live feed."""
    root = job_folder(spark, "streaming_channel_counts", base_dir)
    state = _state(spark, root, with_paths=False)
    counts = TableStore(spark, f"{root}/counts")
    feeds.start_touch_upkeep(_feed(spark, base_dir), state, f"{root}/checkpoint", counts)
    return counts.read("channel_counts")


def streaming_hourly_channel_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly on-time and late page views per channel from the live feed."""
    root = job_folder(spark, "streaming_hourly_channel_touches", base_dir)
    counts = TableStore(spark, f"{root}/counts")
    feeds.start_hourly_touches(_feed(spark, base_dir), counts, f"{root}/late_rows", f"{root}/checkpoint")
    return counts.read("hourly_channel_touches")


def streaming_paths_to_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion paths emitted from the live feed and revised as late touches arrive."""
    root = job_folder(spark, "streaming_paths_to_conversion", base_dir)
    state = _state(spark, root, with_paths=True)
    feeds.start_touch_upkeep(_feed(spark, base_dir), state, f"{root}/checkpoint")
    return state.conversion_paths()


def unmerged_spans(came: dict[date, int], taken: dict[date, int]) -> list[tuple[date, date]]:
    """First and last date of the spans to merge: neighbouring arrival dates with more rows than were taken.

    A job that runs daily has one or two dates to merge; a backlog is merged in
    spans of BACKLOG_DAYS, since a run's fixed cost outweighs its rows.
    """
    spans: list[tuple[date, date]] = []
    open_span = False
    for day in sorted(came):
        if came[day] <= taken.get(day, 0):
            open_span = False
        elif open_span and day < spans[-1][0] + timedelta(days=BACKLOG_DAYS):
            spans[-1] = spans[-1][0], day
        else:
            spans.append((day, day))
            open_span = True
    return spans


def merge_new_arrivals(state: AttributionState | StitchedHistory, events: DataFrame) -> None:
    """Merge every arrival date with rows that no finished run has taken.

    Dates that come after later ones, and rows that arrive after their date was
    merged, as when a job runs at noon, are therefore merged by the next run.
    """
    for first, last in unmerged_spans(arrivals(events), state.manifest.taken()):
        state.merge(events, first, last)


def incremental_sessions_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges of newly arrived events into the stored touches."""
    state = _state(spark, job_folder(spark, "incremental_sessions_merge", base_dir), with_paths=False)
    merge_new_arrivals(state, src.read_web_events(spark, base_dir))
    return state.sessions()


def incremental_path_summary_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh of the path tables for customers with new arrivals only, then the summary."""
    state = _state(spark, job_folder(spark, "incremental_path_summary_refresh", base_dir), with_paths=True)
    merge_new_arrivals(state, src.read_web_events(spark, base_dir))
    return state.summary()


def stitched_history_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path summary in which anonymous history counts for the login its cookie got later."""
    root = job_folder(spark, "stitched_history_refresh", base_dir)
    history = StitchedHistory(TableStore(spark, f"{root}/tables"), SHOP, BUCKETS)
    merge_new_arrivals(history, src.read_web_events(spark, base_dir))
    return history.store_summary()
