"""Groups of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.session import work_dir
from sparkloom.sources.files import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of ``links`` (a, b).

    Every node points to a smaller one. Each round hangs a node's other neighbours below its
    smallest and lets every pointer skip a step, until nothing changes, so long chains take
    few rounds. Rounds are written to the shared folder, which keeps the lineage short, and
    no component is ever gathered in one task. A node linked only with itself is a component.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    links = stage(links.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), f"{folder}/links")
    edges, before, round_ = links.where("node > to"), None, 0
    while True:
        edges = stage(edges, f"{folder}/round-{round_}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, round_ = state, round_ + 1
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        hung = edges.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")),
            F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e")).select("e.*")
        hung = hung.where("node > to").distinct()
        above = hung.groupBy("node").agg(F.min("to").alias("least")).withColumnRenamed("node", "to")
        edges = hung.join(above, "to", "left").select("node", F.coalesce("least", "to").alias("to")).distinct()
    nodes = links.select(F.explode(F.array("node", "to")).alias("node")).distinct()
    return nodes.join(edges, "node", "left").select("node", F.coalesce("to", "node").alias("component"))
