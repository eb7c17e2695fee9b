"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.tables.locations import stored

# Links that one task joins up directly once the rounds have left no more than these.
LAST_LINKS = 100_000


def _join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Point every node at one node of its component (union-find over a bounded rest)."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parent[root(a)] = root(b)
    yield pd.DataFrame({"node": list(parent), "next": [root(x) for x in parent]})


def _pointers(links: DataFrame, seed: int) -> DataFrame:
    """Point every node at the neighbour (or itself) that comes first in the order ``seed`` draws."""

    def rank(end: str) -> Column:
        return F.struct(F.xxhash64(F.col(end), F.lit(seed)).alias("rank"), F.col(end).alias("node"))

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.groupBy("a").agg(F.min(rank("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("next")))


def connected_components(links: DataFrame, left: str, right: str, last_links: int = LAST_LINKS) -> DataFrame:
    """One row per node that has a link to another node: ``node`` and ``component``, the smallest
    node that can be reached from it. Links are undirected; links with a NULL end and links of a
    node to itself are ignored.

    Each round points every node at its first neighbour in a random order, then replaces both ends
    of every link by the nodes they point at. The order is drawn anew each round, so long chains
    halve as well, and the number of rounds grows with the logarithm of the graph. Neighbour minima
    are reduced before the shuffle, so a node with very many links stays cheap. When at most
    ``last_links`` links are left, one task joins them up; 0 leaves all of the work to the rounds."""
    links = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b"), "component-links")
    steps: list[DataFrame] = []
    while n_links := links.count():
        if n_links <= last_links:
            steps.append(links.coalesce(1).mapInPandas(
                _join_up, f"node {links.schema['a'].dataType.simpleString()}, next {links.schema['a'].dataType.simpleString()}"))
            break
        pointer = stored(_pointers(links, len(steps)), "component-pointers")
        steps.append(pointer)
        for end in ("a", "b"):
            links = links.join(pointer.select(F.col("node").alias(end), F.col("next").alias(f"next_{end}")), end)
        links = stored(links.select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
                       .where("a != b").distinct(), "component-links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = steps[0].select("node", F.col("next").alias("label"))
    for step in steps[1:]:
        labels = (labels.join(step.withColumnRenamed("node", "label"), "label", "left")
                  .select("node", F.coalesce("next", "label").alias("label")))
    labels = stored(labels, "component-labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
