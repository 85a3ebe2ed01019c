"""Identity resolution: stitching cookies to logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_attribution.functions.identity import has_login, stitched_customer_id
from journey_attribution.operators.components import connected_components
from journey_attribution.session import shared_dir


def stitch_identity(events: DataFrame, user_mapping: DataFrame) -> DataFrame:
    """Add ``customerId`` through a left join to a cookie-to-login mapping.

    Every mapping row with the same cookie pairs with the event, so a cookie
    mapped twice yields two rows.  The mapping grows with the user base, so
    no broadcast is forced; adaptive execution picks the join and splits a
    skewed cookie's partition.
    """
    m = user_mapping.select(F.col("domain_userid").alias("__map_key"), F.col("user_id").alias("__map_user"))
    joined = events.join(m, events["domain_userid"] == m["__map_key"], "left")
    return joined.withColumn(
        "customerId",
        stitched_customer_id(F.col("user_id"), F.col("domain_userid"), F.col("__map_key"), F.col("__map_user")),
    ).drop("__map_key", "__map_user")


def build_user_mapping(events: DataFrame) -> DataFrame:
    """Each cookie's latest non-empty login.

    Ties on time go to the greatest login id.  ``max`` over a (time, login)
    struct aggregates partially before the shuffle, so a cookie with many
    events costs one row per map task.
    """
    signed_in = events.where(F.col("domain_userid").isNotNull() & F.col("derived_tstamp").isNotNull()
                             & has_login(F.col("user_id")))
    latest = signed_in.groupBy("domain_userid").agg(F.max(F.struct("derived_tstamp", "user_id")).alias("m"))
    return latest.select("domain_userid", F.col("m.user_id").alias("user_id"))


def identity_edges(events: DataFrame, user_mapping: DataFrame | None) -> DataFrame:
    """Distinct (cookie, login) pairs seen in events or the mapping."""
    def edges(df: DataFrame) -> DataFrame:
        return (df.where(F.col("domain_userid").isNotNull() & has_login(F.col("user_id")))
                .select("domain_userid", "user_id"))
    e = edges(events)
    if user_mapping is not None:
        e = e.unionByName(edges(user_mapping))
    return e.distinct()


def identity_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of the cookie-login graph.

    Each login links its cookies to the smallest of them, which turns the graph
    into one of cookies alone.

    Returns one row per cookie: component_id (smallest cookie id in the
    component), cookies and logins (distinct counts in the component).
    """
    shared_dir(spark)
    edges = edges.checkpoint()
    first = edges.groupBy("user_id").agg(F.min("domain_userid").alias("first"))
    groups = connected_components(edges.join(first, "user_id").select("domain_userid", "first")).checkpoint()
    labels = groups.select(F.col("node").alias("domain_userid"), F.col("component").alias("label"))
    cookie_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cookies"))
    login_counts = (edges.join(labels, "domain_userid").select("label", "user_id").distinct()
                    .groupBy("label").agg(F.count(F.lit(1)).alias("logins")))
    return (labels.join(cookie_counts, "label").join(login_counts, "label")
            .select("domain_userid", F.col("label").alias("component_id"), "cookies", "logins"))
