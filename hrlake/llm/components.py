"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.llm.staging import staged


def _stars(links: DataFrame) -> DataFrame:
    """One contraction round over links (high, low), high > low.

    Every node first hands its smallest neighbour to its larger ones, then to
    its smaller ones. Components stay as they are and get flatter. The minimum
    per node combines map-side, and a node with very many links only widens a
    join that Spark can split. The joins are merge joins, as the links grow with the
    data: broadcast, each round's would add up in the driver's memory.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("smallest"))
    larger = (
        both.where("low > high")
        .join(smallest.hint("merge"), "high")
        .select(F.col("low").alias("high"), F.least("high", "smallest").alias("low"))
        .distinct()
    )
    smallest = larger.groupBy("high").agg(F.min("low").alias("smallest"))
    smaller = (
        larger.join(smallest.hint("merge"), "high")
        .where("low > smallest")
        .select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    )
    roots = smallest.select("high", F.col("smallest").alias("low"))
    return smaller.unionByName(roots).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, root).

    ``links`` has two columns of one orderable type. Direction, repeats and
    links of a node to itself do not matter, and links with a NULL end are
    ignored. Roots themselves are not listed, so an empty table gives an empty
    table. Rounds grow with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = staged(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        links = staged(_stars(links), "links")
