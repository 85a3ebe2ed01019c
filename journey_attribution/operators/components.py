"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_attribution.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose first two columns are linked nodes.

    A component is named by its smallest node. Alternating star contraction: a
    node's larger neighbours are linked to its smallest neighbour, then the
    smaller ones are. Chains shorten by a constant factor in each round, so the
    number of rounds grows with the logarithm of the longest chain. The loop
    ends when a round changes nothing. Each round's links are checkpointed in
    the shared folder. Links with a null end are ignored; a node linked only
    with itself is its own component.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns[:2]
    given = links.select(F.col(a).alias("node"), F.col(b).alias("near")).dropna().checkpoint()
    down = (given.where("node <> near")
            .select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct())
    before = None
    while True:
        around = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = around.groupBy("node").agg(F.min("near").alias("least"))
        larger = (around.where("near > node").join(smallest, "node")
                  .select(F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct())
        smallest = larger.groupBy("node").agg(F.min("near").alias("least"))
        down = (larger.join(smallest, "node").where("near <> least")
                .select(F.col("near").alias("node"), F.col("least").alias("near"))
                .unionByName(smallest.withColumnRenamed("least", "near")).distinct().checkpoint())
        now = down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if now == before:
            break
        before = now
    nodes = given.select("node").union(given.select("near")).distinct()
    return nodes.join(down, "node", "left").select("node", F.coalesce("near", "node").alias("component"))
