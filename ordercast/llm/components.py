"""Connected components of a graph held in a table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercast.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``edges`` has two columns of one ordered type; direction, repeats and loops do not matter,
    rows with a null are ignored.  Returns ``node`` and ``component``, the smallest node
    reachable, for each node that is linked with another.  An empty table gives an empty one.

    Alternates two steps until every component is a star around its smallest node: each
    node passes its smallest neighbour to its larger neighbours, then each node links its
    smaller neighbours to the smallest of them.  Minima are aggregated before they are joined
    back, so a node with very many links is spread over tasks, and the number of steps grows
    with the logarithm of a component's diameter.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"), (a != b).alias("differ"))
    links = stored(links.where("differ").select("child", "parent").distinct(), "components")
    while not _is_stars(links):
        links = stored(_small_star(_large_star(links)), "components")
    roots = links.select("parent").distinct().select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("parent").alias("node"), F.col("parent").alias("other")).union(links)
    lowest = ends.groupBy("node").agg(F.min("other").alias("lowest"))
    return (links.join(lowest, links["parent"] == lowest["node"])
            .select("child", F.col("lowest").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("lowest"))
    moved = (links.join(lowest, links["child"] == lowest["node"]).where("parent != lowest")
             .select(F.col("parent").alias("child"), F.col("lowest").alias("parent")))
    return lowest.select(F.col("node").alias("child"), F.col("lowest").alias("parent")).union(moved).distinct()


def _is_stars(links: DataFrame) -> bool:
    """Whether every child has one parent and no parent is a child."""
    parents = links.select("parent").distinct().select(F.col("parent").alias("node"), F.lit(1).alias("n"))
    uses = links.select(F.col("child").alias("node"), F.lit(1).alias("n")).union(parents)
    return uses.groupBy("node").agg(F.sum("n").alias("n")).where("n > 1").isEmpty()
