"""Stored attribution tables in which a cookie's history follows its login.

A visitor is anonymous until signing in. ``StitchedHistory`` keeps each cookie's
latest login, and when one appears or changes, the cookie's stored touches and
conversions get the new customer key. Paths are rebuilt for the customers whose
touches or conversions changed, and for no others.

Logins, touches and conversions are filed by cookie, paths by customer. A run
writes new versions of the buckets it changes, and one marker at its end makes
all of them current together. A stopped run therefore leaves nothing behind that
a later one would read.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.functions.identity import has_login, stitched_customer_id
from journey_attribution.functions.timeparts import utc_date, within_dates
from journey_attribution.operators import events as ev
from journey_attribution.operators import paths
from journey_attribution.session import shared_dir
from journey_attribution.sources.store import BucketedTable, Manifest, TableStore, new_run_id
from journey_attribution.streaming.state import CONVERSION, NON_CONVERSION, PATH_SCHEMA, null_safe_semi, path_rows

LOGIN_SCHEMA = "domain_userid string, latest struct<derived_tstamp: timestamp, user_id: string>"
TOUCH_SCHEMA = ("user_id string, domain_userid string, domain_sessionid string, derived_tstamp timestamp, refr_urlpath string, "
                "mkt_medium string, mkt_source string, mkt_campaign string, arrived date, customerId string")
CONVERSION_SCHEMA = ("user_id string, domain_userid string, conversionTimestamp timestamp, revenue double, "
                     "arrived date, customerId string")


def latest_logins(events: DataFrame) -> DataFrame:
    """Each cookie's latest login with its time; ties go to the greatest login."""
    signed_in = events.where(F.col("domain_userid").isNotNull() & F.col("derived_tstamp").isNotNull() & has_login(F.col("user_id")))
    return signed_in.groupBy("domain_userid").agg(F.max(F.struct("derived_tstamp", "user_id")).alias("latest"))


def with_customer(rows: DataFrame, logins: DataFrame) -> DataFrame:
    """Set ``customerId``: the row's own login, else its cookie's latest one, else the cookie."""
    known = logins.select(F.col("domain_userid").alias("__cookie"), F.col("latest.user_id").alias("__login"))
    key = stitched_customer_id(F.col("user_id"), F.col("domain_userid"), F.col("__cookie"), F.col("__login"))
    return (rows.join(known, F.col("domain_userid") == F.col("__cookie"), "left")
            .withColumn("customerId", key).drop("__cookie", "__login"))


def changed_customers(pairs: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Customers whose rows differ between the two sides of any pair of tables.

    Row hashes are added on one side and taken away on the other, so that only
    differences remain. Their halves are added apart, which whole numbers of 64 bits
    hold for two billion rows of a customer. Each task sends one row per customer.
    """
    signed = [side.select("customerId", F.xxhash64(F.lit(k), *[c for c in side.columns if c not in ("customerId", "arrived")])
                          .alias("h"), F.lit(sign).cast("long").alias("sign"))
              for k, pair in enumerate(pairs) for side, sign in zip(pair, (-1, 1))]
    rows = signed[0]
    for more in signed[1:]:
        rows = rows.unionByName(more)
    low, high = F.col("h").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("h", 32)
    total = rows.groupBy("customerId").agg(F.sum("sign").alias("n"), F.sum(low * F.col("sign")).alias("low"),
                                           F.sum(high * F.col("sign")).alias("high"))
    return total.where("n <> 0 OR low <> 0 OR high <> 0").select("customerId")


class StitchedHistory:
    def __init__(self, store: TableStore, cfg: AttributionConfig, buckets: int = 64):
        self.store, self.cfg = store, cfg
        self.logins = BucketedTable(store, "logins", LOGIN_SCHEMA, buckets)
        self.touches = BucketedTable(store, "touches", TOUCH_SCHEMA, buckets)
        self.conversions = BucketedTable(store, "conversions", CONVERSION_SCHEMA, buckets)
        self.paths = BucketedTable(store, "paths", PATH_SCHEMA, buckets)
        self.manifest = Manifest(store)

    def merge(self, events: DataFrame, first: date, last: date | None = None) -> None:
        """Merge the events that arrived from ``first`` to ``last`` (default: on ``first``).

        Dates may come in any order. Rows that an earlier run stored for the
        same dates are replaced, so merging a date again changes nothing.
        """
        shared_dir(self.store.spark)
        last = last or first
        run_id, done = new_run_id(), self.manifest.runs()
        now = done | {run_id}
        bucket = self.touches.bucket_of(F.col("domain_userid"))
        arrived = events.where(within_dates("collector_tstamp", first, last))
        day = utc_date("collector_tstamp").alias("arrived")
        # One pass over two columns gives every date's rows and the buckets they fall in.
        came = arrived.groupBy(day, bucket.alias("b")).count().collect()

        # Logins of every arriving row count, whatever its event time.
        seen = latest_logins(arrived).checkpoint()
        buckets = self._buckets(seen.select(bucket))
        logins = (self.logins.read(buckets, runs=done).unionByName(seen)
                  .groupBy("domain_userid").agg(F.max("latest").alias("latest")))
        self.logins.write(run_id, logins.withColumn("__b", bucket), "__b", buckets)

        views = ev.candidate_views(arrived.withColumn("arrived", day), self.cfg, "arrived")
        sales = (ev.conversion_window(arrived, self.cfg).where(ev.positive_total(arrived))
                 .select("user_id", "domain_userid", F.col("derived_tstamp").alias("conversionTimestamp"),
                         F.col("tr_total").cast("double").alias("revenue"), day))
        buckets = sorted({r["b"] for r in came})
        known = self.logins.read(buckets, runs=now)
        others = ~F.col("arrived").between(first, last)
        pairs = []
        for table, rows, keep in ((self.touches, views, ev.first_page_views), (self.conversions, sales, lambda df: df)):
            before = table.read(buckets, runs=done)
            merged = keep(before.where(others).drop("customerId").unionByName(rows))
            table.write(run_id, with_customer(merged, known).withColumn("__b", bucket), "__b", buckets)
            pairs.append((before, table.read(buckets, runs=now)))
        self._refresh_paths(changed_customers(pairs).checkpoint(), run_id, done)
        taken: Counter[date] = Counter()
        for r in came:
            taken[r["arrived"]] += r["count"]
        self.manifest.finish(run_id, taken)

    @staticmethod
    def _buckets(ids: DataFrame) -> list[int]:
        """Distinct bucket ids: at most the tables' bucket count."""
        return sorted(r[0] for r in ids.distinct().collect())

    def _refresh_paths(self, changed: DataFrame, run_id: str, done: set[str]) -> None:
        now = done | {run_id}
        bucket = self.paths.bucket_of(F.col("customerId"))
        buckets = self._buckets(changed.select(bucket))
        if not buckets:
            return
        sessions = ev.label_touches(null_safe_semi(self.touches.read(runs=now), changed), F.col("customerId")).persist()
        conversions = null_safe_semi(self.conversions.read(runs=now), changed).persist()
        stored = self.paths.read(buckets, runs=done)
        gone = changed.select(F.col("customerId").alias("__k"))
        kept = stored.join(gone, stored["customerId"].eqNullSafe(gone["__k"]), "left_anti")
        rows = kept.unionByName(path_rows(conversions, sessions, self.cfg))
        try:
            self.paths.write(run_id, rows.withColumn("__b", bucket), "__b", buckets)
        finally:
            sessions.unpersist()
            conversions.unpersist()

    def store_summary(self) -> DataFrame:
        """Summarise the stored paths into table ``path_summary`` and return it."""
        stored = self.paths.read(runs=self.manifest.runs())
        summary = paths.path_summary(stored.where(F.col("kind") == CONVERSION), stored.where(F.col("kind") == NON_CONVERSION))
        return self.store.spark.read.parquet(self.store.write("path_summary", summary))
