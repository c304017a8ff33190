"""Connected components of a link table, computed by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrelay.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    ``links`` has two columns of equal type; direction, repeats and self-links
    do not matter and rows with a NULL end are ignored.  Returns ``(node,
    root)`` for every node that has a link to another one.

    Large-star and small-star rounds alternate until the links stop changing;
    by then every link joins a node to its component's smallest one.  The
    rounds needed grow with the logarithm of the component size, each is
    written to the shared folder, and only two numbers a round reach Spark's
    driver.  A node with very many links is spread by Spark's skew joins.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = materialize(
        links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before, now = None, _signature(stars)
    while now != before and now[0]:
        stars = materialize(_small_star(_large_star(stars)).distinct(), "links")
        before, now = now, _signature(stars)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        stars.select("low", "low").distinct())


def _signature(stars: DataFrame) -> tuple[int, int | None]:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = stars.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
        stars.select("high", "low"))
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    return (around.join(smallest, "node").where("other > node")
            .select(F.least("node", "least").alias("low"), F.col("other").alias("high")))


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("high").agg(F.min("low").alias("least"))
    return (stars.join(smallest, "high").where("low != least")
            .select(F.col("least").alias("low"), F.col("low").alias("high"))
            .union(smallest.select("least", "high")))
