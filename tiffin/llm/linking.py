"""Connected groups from keys that rows share, and pairwise checks inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.staging import saved


def key_edges(rows: DataFrame) -> DataFrame:
    """Edges (u, v), v < u, that connect all nodes with the same key: (key, node) -> each node and the key's first.

    The window only keeps the first node of a key while it streams over the others.
    """
    by_node = Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(F.col("node").alias("u"), F.first("node").over(by_node).alias("v")).where("u > v").distinct()


def key_stars(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Groups of nodes (component, node) in which any two nodes with a key in common meet.

    ``rows`` holds (key, node, follows).  A row that follows says that ``node`` has keys which only the node named by its ``key``
    states.  Nodes meet around the first node of each of their keys.  These groups overlap but don't chain: two nodes
    without a common key meet only if both share one with the same third or follow it.
    """
    by_node = Window.partitionBy("follows", "key").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    centre = F.when(F.col("follows"), F.col("key")).otherwise(F.first("node").over(by_node))
    edges = saved(spark, rows.select("follows", "node", centre.alias("component")).where("node != component").distinct())
    direct = edges.where("not follows").select("component", "node")
    behind = edges.where("follows").select(F.col("component").alias("leader"), "node")
    led = direct.withColumnRenamed("node", "leader").union(behind.select("leader", "leader").distinct())
    around = direct.union(behind.join(led, "leader").select("component", "node"))
    return around.union(around.select("component", "component")).distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge: (node, component).

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    neighbour, then each node and its smaller neighbours to the smallest of them.  The number of
    rounds grows with the logarithm of a component's size.  Each round is saved, so a lost executor
    costs one round.
    """
    edges = saved(spark, edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(smallest, "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u > v")
            .distinct()
        )
        edges = saved(spark, small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state


def comparison_tasks(members: DataFrame, size: int) -> DataFrame:
    """Deal the members of each component (component, node, weight) to tasks that compare them.

    Adds ``left``, ``right`` and ``task``.  All rows of a (component, left, right) group are to be compared,
    and a task holds whole groups.  A component whose weights add up to ``size`` or less is one group, and small
    ones share tasks; a heavier component is cut into blocks, one group for every pair of blocks, so
    it spreads over many tasks and none holds more than a few times ``size``.
    """
    counts = members.groupBy("component").agg(F.ceil(F.sum("weight") / size).cast("int").alias("blocks"))
    n_tasks = members.agg(F.ceil(F.sum("weight") / size)).first()[0] or 1
    dealt = members.join(counts, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    alone = F.pmod(F.xxhash64("component"), F.lit(n_tasks))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("own", "other"))
        .withColumn("right", F.greatest("own", "other"))
        .withColumn("task", F.when(F.col("blocks") == 1, alone).otherwise(F.xxhash64("component", "left", "right")))
        .drop("own", "other", "blocks")
    )
