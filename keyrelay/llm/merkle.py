"""Merkle manifests of datasets: hash trees whose nodes carry the leaves they cover.

Records are the leaves.  Those of one group, such as a language, form a tree in the
order of their ids, and the trees' tops form one more tree.  Every two neighbours
become one node; a last one without a neighbour is hashed alone.

A node is labelled with the interval of leaf ranks that it covers.  Nodes are kept
in blocks that hold ``BLOCK_LEVELS`` levels, so a table of any size needs only a few
joins: each block is attached to the block whose interval contains its own.  Within
a parent, the sibling of a node is the child that covers the rest of its interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrelay.llm.scratch import shuffle_width
from keyrelay.sources.workspace import materialize

BLOCK_LEVELS = 10
PATH = "array<struct<hash: string, left: boolean>>"


def record_hash(*fields: Column | str) -> Column:
    """SHA-256 of a record: each field is ``-`` if NULL, else its UTF-8 length, ``:`` and text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The top that a leaf and the siblings on its way up give."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda h, s: F.sha2(
        F.when(s["left"], F.concat(s["hash"], h)).otherwise(F.concat(h, s["hash"])), 256))


def _labelled(leaves: DataFrame) -> DataFrame:
    """``tree, total, lo, hi, hash, row``: every leaf with its rank interval in its tree.

    Rows are sorted over ranges of all trees at once, so no tree has to fit one task.
    """
    order = ["tree", "key", "hash"]
    placed = materialize(
        leaves.repartitionByRange(shuffle_width(leaves), *order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id()), "merkle_leaves")
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        "tree", "part", F.sum("n").over(tree).alias("total"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    lo = F.col("p.at") + F.col("q.shift")
    return placed.alias("p").join(parts.alias("q"), F.col("p.tree").eqNullSafe(F.col("q.tree")) & (
        F.col("p.part") == F.col("q.part"))).select(
        "p.tree", "total", lo.alias("lo"), (lo + 1).alias("hi"), "hash", "row")


def _levels(nodes: Column, count: Column) -> Column:
    """Levels of nodes from ``nodes`` up, ``count`` of them above the first."""
    def above(level: Column) -> Column:
        firsts = F.filter(level, lambda _, i: i % 2 == 0)
        return F.transform(firsts, lambda left, i: F.struct(
            left["lo"].alias("lo"),
            F.coalesce(F.get(level, 2 * i + 1)["hi"], left["hi"]).alias("hi"),
            F.sha2(F.concat(left["hash"], F.coalesce(F.get(level, 2 * i + 1)["hash"], F.lit(""))),
                   256).alias("hash")))

    first = F.array(F.transform(nodes, lambda n: F.struct(n["lo"], n["hi"], n["hash"])))
    steps = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    kind = "array<array<struct<lo: bigint, hi: bigint, hash: string>>>"
    return F.aggregate(steps, first.cast(kind), lambda levels, _: F.concat(
        levels, F.array(above(F.element_at(levels, -1)))).cast(kind))


def _paths(levels: Column, path: Column) -> Column:
    """The way up from each node of the lowest level, given the way up from the top."""
    def below(paths: Column, level: Column) -> Column:
        def step(node: Column, i: Column) -> Column:
            parent = F.floor(i / 2).cast("int")
            rest = F.get(F.filter(F.slice(level, 2 * parent + 1, 2),
                                  lambda child: child["lo"] != node["lo"]), F.lit(0))
            sibling = F.struct(F.coalesce(rest["hash"], F.lit("")).alias("hash"),
                               F.coalesce(rest["lo"] < node["lo"], F.lit(False)).alias("left"))
            return F.concat(F.array(sibling), F.get(paths, parent))
        return F.transform(level, step).cast(f"array<{PATH}>")

    down = F.reverse(F.slice(levels, 1, F.size(levels) - 1))
    return F.aggregate(down, F.array(path).cast(f"array<{PATH}>"), below)


def _blocks(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of neighbouring nodes, from the leaves up to one block for each tree.

    A block has its ``nodes``, how many levels it holds above them, and its top's
    ``hash`` and interval ``lo`` to ``hi``.
    """
    found, nodes, width = [], leaves, 1
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while not found or width < largest:
        remaining = F.ceil(F.col("total") / width)
        levels = F.when(remaining < 2, 0).otherwise(F.least(
            F.lit(BLOCK_LEVELS), F.length(F.bin(remaining - 1))))
        width <<= BLOCK_LEVELS
        grouped = nodes.groupBy("tree", "total", F.floor(F.col("lo") / width).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "hash", "row"))).alias("nodes"))
        top = F.element_at(F.element_at(_levels(F.col("nodes"), F.col("levels")), -1), 1)
        found.append(materialize(
            grouped.withColumn("levels", levels).withColumn("top", top)
            .select("tree", "total", "nodes", "levels", "top.*"), "merkle_blocks"))
        nodes = found[-1].select("tree", "total", "lo", "hi", "hash", F.lit(None).alias("row"))
    return found


def _attach(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, top, lo, hash, row, path`` of the blocks' nodes, from the ways up of their tops."""
    joined = blocks.alias("b").join(above.alias("a"), F.col("b.tree").eqNullSafe(F.col("a.tree")) & (
        F.col("b.lo") == F.col("a.lo"))).select("b.tree", "top", "nodes", "levels", "path")
    paths = _paths(_levels(F.col("nodes"), F.col("levels")), F.col("path"))
    return joined.select("tree", "top", F.explode(F.arrays_zip(
        "nodes", paths.alias("paths"))).alias("n")).select(
        "tree", "top", "n.nodes.*", F.col("n.paths").alias("path"))


def _grown(leaves: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Every leaf with its tree's top and its way up; ``above`` continues it over the top."""
    strata = _blocks(_labelled(leaves))
    tops = strata[-1].select("tree", F.lit(0).alias("lo"), F.col("hash").alias("top"))
    if above is None:
        way = tops.withColumn("path", F.array().cast(PATH))
    else:
        way = _grown(above(tops))
        way = way.select(F.col("row.tree").alias("tree"), F.lit(0).alias("lo"),
                         F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root"))
                         .alias("top"), "path")
    for blocks in reversed(strata):
        way = _attach(blocks, way)
    return way


def prove_records(records: DataFrame, group: str = "lang", key: str = "doc_id",
                  leaf: str = "leaf") -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``path``.

    ``subroot`` tops the tree of the record's group, ``root`` the tree of all
    groups, and ``path`` lists the siblings from the leaf to the root (an empty hash
    where there is none).  NULL is a group of its own and comes first, as do NULL
    keys; rows that share a key are ordered by their hash.  Input columns named like
    the new ones are replaced.  An empty table gives no rows.
    """
    rows = records.drop("subroot", "root", "path")
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"),
                         F.col(leaf).alias("hash"), F.struct(*rows.columns).alias("row"))

    def roots(tops: DataFrame) -> DataFrame:
        return tops.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("key"),
                           F.col("top").alias("hash"), F.struct("tree").alias("row"))

    return _grown(leaves, roots).select("row.*", "top.subroot", "top.root", "path")


def verify_received(records: DataFrame, received: str = "received") -> DataFrame:
    """Check each record as it was received against the root of the original dataset.

    ``records`` has ``doc_id``, ``lang``, the original ``leaf`` and the hash of the
    record as ``received``.  Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``; ``proof_sha256`` is the digest of all siblings.
    """
    siblings = F.array_join(F.transform("path", lambda s: s["hash"]), "")
    return prove_records(records).withColumn("folded_root", folded(received, "path")).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
