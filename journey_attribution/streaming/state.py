"""Incremental upkeep of touches, conversions and paths.

``AttributionState`` applies a chunk of newly arrived events (a streaming
micro-batch or one arrival date) to stored tables:

* touches are keyed by (cookie, session) and keep only the earliest views;
  an earlier late view replaces the stored ones, an equal one joins them;
* conversions are appended, tagged with the chunk that brought them;
* the conversion and non-conversion paths of every customer whose touches
  or conversions changed are rebuilt from the stored tables and upserted;
  other customers' rows stay as they are.

Each row carries a tag (its batch id or arrival date).  Rows stored under a
tag are removed before rows with that tag are applied again, so rerunning a
batch or date changes nothing, and a date of which more rows have come can be
merged anew.  A run's tables become current together, once all are written; a
stopped run leaves nothing that a later one would read.  All steps are joins
and aggregations over the affected buckets only; the driver sees bucket ids
and one row count per arrival date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.identity import customer_id
from journey_attribution.functions.timeparts import utc_date, within_dates
from journey_attribution.operators import events as ev
from journey_attribution.operators import paths
from journey_attribution.sources.store import BucketedTable, Manifest, TableStore, new_run_id

VIEW_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("domain_userid", T.StringType()),
    T.StructField("domain_sessionid", T.StringType()),
    T.StructField("derived_tstamp", T.TimestampType()),
    T.StructField("refr_urlpath", T.StringType()),
    T.StructField("mkt_medium", T.StringType()),
    T.StructField("mkt_source", T.StringType()),
    T.StructField("mkt_campaign", T.StringType()),
    T.StructField("chunk", T.StringType()),
])
CONVERSION_SCHEMA = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("conversionTimestamp", T.TimestampType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("chunk", T.StringType()),
])
# Both path tables in one: ``kind`` is 'conversion' or 'non_conversion';
# the conversion columns are NULL on non-conversion rows.
PATH_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("conversionTimestamp", T.TimestampType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("path", T.StringType()),
    T.StructField("transformedPath", T.StringType()),
])
CONVERSION, NON_CONVERSION = "conversion", "non_conversion"
SESSION_KEY = ["domain_userid", "domain_sessionid"]


def _buckets(df: DataFrame, col: str = "__b") -> list[int]:
    """Distinct bucket ids in ``df``: at most the table's bucket count."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def arrivals(events: DataFrame) -> dict[date, int]:
    """Number of events that arrived on each UTC date."""
    return {r["day"]: r["count"] for r in events.groupBy(utc_date("collector_tstamp").alias("day")).count().collect()}


def null_safe_semi(df: DataFrame, keys: DataFrame, col: str = "customerId") -> DataFrame:
    k = keys.select(F.col(col).alias("__k")).distinct()
    return df.join(k, df[col].eqNullSafe(k["__k"]), "left_semi")


def path_rows(conversions: DataFrame, sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Conversion and non-conversion paths in the shape of the stored path table."""
    converting = paths.paths_to_conversion(conversions, sessions, cfg)
    others = paths.paths_to_non_conversion(conversions, sessions, cfg)
    return (converting.select(F.lit(CONVERSION).alias("kind"), *converting.columns)
            .unionByName(others.select(F.lit(NON_CONVERSION).alias("kind"), "customerId",
                                       F.lit(None).cast("timestamp").alias("conversionTimestamp"),
                                       F.lit(None).cast("double").alias("revenue"), "path", "transformedPath")))


class AttributionState:
    def __init__(self, store: TableStore, cfg: AttributionConfig, buckets: int = 64, with_paths: bool = True):
        self.store, self.cfg, self.with_paths = store, cfg, with_paths
        self.manifest = Manifest(store)
        self.touches = BucketedTable(store, "touches", VIEW_SCHEMA, buckets)
        self.conversions = BucketedTable(store, "conversions", CONVERSION_SCHEMA, buckets)
        self.paths = BucketedTable(store, "paths", PATH_SCHEMA, buckets)

    # -- reading -------------------------------------------------------------

    def sessions(self) -> DataFrame:
        """The touches table in the shape of sessions_by_customer_id."""
        return ev.label_touches(self.touches.read(runs=self.manifest.runs()), customer_id())

    def conversion_paths(self) -> DataFrame:
        """The stored paths_to_conversion table."""
        return (self.paths.read(runs=self.manifest.runs()).where(F.col("kind") == CONVERSION)
                .select("customerId", "conversionTimestamp", "revenue", "path", "transformedPath"))

    def non_conversion_paths(self) -> DataFrame:
        """The stored paths_to_non_conversion table."""
        return (self.paths.read(runs=self.manifest.runs()).where(F.col("kind") == NON_CONVERSION)
                .select("customerId", "path", "transformedPath"))

    def summary(self) -> DataFrame:
        return paths.path_summary(self.conversion_paths(), self.non_conversion_paths())

    # -- applying a chunk ----------------------------------------------------

    def merge(self, events: DataFrame, first: date, last: date | None = None) -> None:
        """Merge the events that arrived from ``first`` to ``last`` (default: on ``first``).

        Dates may come in any order, and again. Rows whose event time lies
        outside the scanned range can change no table, so they are filtered out
        before the run. Both filters reach the scan.
        """
        last = last or first
        arrived = events.where(within_dates("collector_tstamp", first, last))
        oldest = self.cfg.window_start - timedelta(days=self.cfg.lookback_days + 1)
        days = [(first + timedelta(days=k)).isoformat() for k in range((last - first).days + 1)]
        run_id = new_run_id()
        self.apply(arrived.where(within_dates("derived_tstamp", oldest, self.cfg.window_end)), run_id,
                   utc_date("collector_tstamp").cast("string"), days)
        self.manifest.finish(run_id, arrivals(arrived))

    def apply(self, chunk: DataFrame, run_id: str, tag: Column, tags: list[str]) -> None:
        """Apply newly arrived raw events as run ``run_id``, in place of those stored under ``tags``.

        ``tag`` gives the tag of each event. The run becomes current when its
        manifest is written. Intermediate frames of the run are persisted while
        it lasts; each is rebuilt from stored files if an executor is lost.
        """
        self._held: list[DataFrame] = []
        self._done = self.manifest.runs(before=run_id)
        self._now = self._done | {run_id}
        chunk = chunk.withColumn("chunk", tag)
        try:
            views = ev.candidate_views(chunk, self.cfg, "chunk")
            views = self._hold(views.withColumn("__b", self.touches.bucket_of(*[F.col(c) for c in SESSION_KEY])))
            sides = [views.select(F.lit("touches").alias("side"), "__b")]
            if self.with_paths:
                conv = ev.conversions_by_customer_id(chunk, self.cfg, more=("chunk",))
                conv = self._hold(conv.withColumn("__b", self.conversions.bucket_of(F.col("customerId"))))
                # Rows stored under the same tags, to be replaced.
                prior = self.conversions.read(runs=self._done).where(F.col("chunk").isin(tags))
                prior = prior.withColumn("__b", self.conversions.bucket_of(F.col("customerId")))
                sides += [conv.select(F.lit("conversions").alias("side"), "__b"),
                          prior.select(F.lit("conversions").alias("side"), "__b")]
            touched = sides[0]
            for side in sides[1:]:
                touched = touched.unionByName(side)
            # One small action: the bucket ids each table must rewrite.
            found = touched.distinct().collect()
            touch_buckets = sorted(r["__b"] for r in found if r["side"] == "touches")
            conv_buckets = sorted(r["__b"] for r in found if r["side"] == "conversions")
            changed = self._merge_touches(views, tags, run_id, touch_buckets)
            if self.with_paths:
                changed = changed.unionByName(self._append_conversions(conv, prior, tags, run_id, conv_buckets))
                self._refresh_paths(changed, run_id)
        finally:
            for df in self._held:
                df.unpersist()

    def _hold(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def _merge_touches(self, views: DataFrame, tags: list[str], run_id: str, affected: list[int]) -> DataFrame:
        if not affected:
            empty = self.store.spark.createDataFrame([], VIEW_SCHEMA)
            self.last_touch_change = (empty, empty)
            return self.store.spark.createDataFrame([], "customerId string")
        base = (self.touches.read(affected, runs=self._done).where(~F.col("chunk").isin(tags))
                .withColumn("__b", self.touches.bucket_of(*[F.col(c) for c in SESSION_KEY])))
        w = Window.partitionBy(*SESSION_KEY).orderBy("derived_tstamp")
        merged = (base.unionByName(views).withColumn("__r", F.rank().over(w))
                  .where(F.col("__r") == 1).drop("__r"))
        merged = self._hold(merged)
        self.touches.write(run_id, merged, "__b", affected)
        self.last_touch_change = (base.drop("__b"), merged.drop("__b"))
        # Customers whose stored touches may differ: every customer of a
        # session the chunk touched, before and after the merge.
        keys = views.select(*SESSION_KEY).distinct()
        before_rows = base.join(keys, [base[c].eqNullSafe(keys[c]) for c in SESSION_KEY], "left_semi")
        after_rows = merged.join(keys, [merged[c].eqNullSafe(keys[c]) for c in SESSION_KEY], "left_semi")
        return (before_rows.select(customer_id().alias("customerId"))
                .unionByName(after_rows.select(customer_id().alias("customerId"))))

    def _append_conversions(self, conv: DataFrame, prior: DataFrame, tags: list[str], run_id: str,
                            affected: list[int]) -> DataFrame:
        if affected:
            base = (self.conversions.read(affected, runs=self._done).where(~F.col("chunk").isin(tags))
                    .withColumn("__b", self.conversions.bucket_of(F.col("customerId"))))
            self.conversions.write(run_id, base.unionByName(conv), "__b", affected)
        return conv.select("customerId").unionByName(prior.select("customerId"))

    def _refresh_paths(self, changed: DataFrame, run_id: str) -> None:
        changed = self._hold(changed.distinct().withColumn("__b", self.paths.bucket_of(F.col("customerId"))))
        affected = _buckets(changed)
        if not affected:
            return
        sessions = self._hold(null_safe_semi(ev.label_touches(self.touches.read(runs=self._now), customer_id()), changed))
        conversions = self._hold(null_safe_semi(self.conversions.read(runs=self._now).drop("chunk"), changed))
        fresh = path_rows(conversions, sessions, self.cfg)
        base = self.paths.read(affected, runs=self._done)
        kept = base.join(changed.select(F.col("customerId").alias("__k")),
                         base["customerId"].eqNullSafe(F.col("__k")), "left_anti")
        rows = kept.unionByName(fresh).withColumn("__b", self.paths.bucket_of(F.col("customerId")))
        self.paths.write(run_id, rows, "__b", affected)
