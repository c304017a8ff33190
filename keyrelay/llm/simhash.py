"""SimHash near-duplicates found by ball hashing from both ends.

Two fingerprints at most ``r`` bits apart have a value between them that is
within ``r // 2`` bits of one and ``r - r // 2`` of the other.  Every
fingerprint therefore emits the values around it, and those that meet on a
value are linked.  For odd ``r`` only half of the fingerprints need the wider
ball: ends an odd number of bits apart differ in parity, so the wider ball is
emitted by those with an odd number of ones.  Of the ``r`` differing bits more
than half lie in the same 32-bit half, so the wider ball flips bits of one half
only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyrelay.llm.scratch import shuffle_width
from keyrelay.operators.components import connected_components
from keyrelay.sources.workspace import materialize

HASH_SEED = 42


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of a text's lower-cased word shingles as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(
        (xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED) for i in range(count)),
        "<u8", count)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1,
                         bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Column form of :func:`fingerprint_of`."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")
    return of_texts(text)


def _flips(bits: range, count: int) -> list[int]:
    return [sum(1 << b for b in chosen) for chosen in combinations(bits, count)]


def _masks(values: list[int]) -> Column:
    return F.lit(np.array(values, dtype=np.uint64).view(np.int64))


def _values_around(prints: DataFrame, max_distance: int, fixed: range) -> DataFrame:
    """``fingerprint, route, value``: the balls around fingerprints, dealt by one half.

    Only the values' bits in ``fixed`` are shuffled; the flips of the other half
    are made where the rows arrive, which moves a tenth of the rows.
    """
    own, narrow = F.col("fingerprint"), max_distance // 2
    free = range(32) if fixed.start else range(32, 64)
    kept = own.bitwiseAND(_masks([sum(1 << b for b in fixed)])[0])
    routes = _masks([m for k in range(narrow + 1) for m in _flips(fixed, k)])
    routed = prints.select(own, F.explode_outer(
        F.transform(routes, lambda m: kept.bitwiseXOR(m))).alias("route")).repartition(
        shuffle_width(prints), "route")
    flipped = F.bit_count(kept.bitwiseXOR(F.col("route")))
    near = [[m for k in range(narrow - used + 1) for m in _flips(free, k)]
            for used in range(narrow + 1)]
    masks = _masks(near[0])
    if max_distance % 2:
        wide = _masks(near[0] + _flips(free, narrow + 1))
        masks = F.when(F.bit_count(own) % 2 == 1, wide).otherwise(masks)
    for used in range(1, narrow + 1):
        masks = F.when(flipped == used, _masks(near[used])).otherwise(masks)
    start = own.bitwiseXOR(kept).bitwiseXOR(F.col("route"))
    return routed.select(own, "route", F.explode_outer(
        F.transform(masks, lambda m: start.bitwiseXOR(m))).alias("value"))


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(fingerprint, hub)`` that connect all fingerprints within the distance.

    ``prints`` holds distinct fingerprints.  On every value where balls meet,
    all fingerprints are linked to the smallest one whose narrow ball holds the
    value: each such link is within the distance, and no pair within the
    distance stays unconnected.  At most about a thousand different
    fingerprints can meet on a value, so no group grows with the data.
    """
    own = F.col("fingerprint")
    close = F.bit_count(own.bitwiseXOR(F.col("value"))) <= max_distance // 2
    hub = F.min(F.when(close, own)).over(Window.partitionBy("route", "value"))
    halves = (range(32, 64), range(32))[:1 + max_distance % 2]
    met = [_values_around(prints, max_distance, half).select(own, hub.alias("hub")).where(
        (F.col("hub") != own) & (F.bit_count(own.bitwiseXOR(F.col("hub"))) <= max_distance))
        for half in halves]
    return reduce(DataFrame.union, met).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id, fingerprint, component_id``.

    Fingerprints at most ``max_distance`` bits apart are linked; a component's
    id is the smallest ``doc_id`` reachable through links.  NULL, empty and
    blank texts have fingerprint zero and are linked like any other; repeated
    rows are returned as often as given; a NULL ``doc_id`` is never a component
    id unless its component has no other.  An empty table gives no rows.
    """
    return _grouped(docs, ["doc_id"], shingle, max_distance)


def _grouped(docs: DataFrame, keys: list[str], shingle: int, max_distance: int) -> DataFrame:
    """The ``keys`` of every row, ``doc_id`` among them, with ``fingerprint, component_id``."""
    prints = materialize(
        docs.select(*keys, fingerprint(F.col("text"), shingle).alias("fingerprint")), "prints")
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(
        fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fingerprint", "component_id"),
                       "fingerprint").select(*keys, "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate component.

    The one with the component's id stays, once if its row is repeated.  Rows
    without an id cannot be told apart and stay, except exact repeats.  Different
    texts with the same id are judged each.
    """
    copies = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    later = _grouped(copies, ["doc_id", "text_hash"], shingle, max_distance).where(
        "doc_id != component_id").select("doc_id", "text_hash").distinct()
    same = (F.col("d.doc_id") == F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_hash"))
    return docs.alias("d").join(later.alias("l"), same, "left_anti").dropDuplicates(["doc_id", "text"])
