"""Removing byte strings that occur earlier in the corpus, by a distributed suffix sort.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier.
Sorting all suffixes of all texts would move every text a hundred times, so only
suffixes that can matter are sorted:

1. Every string of ``LENGTH`` bytes has an anchor: of the shorter strings in it,
   the one with the smallest hash.  Consecutive strings with the same anchor form
   a run, and equal strings have equal anchors.  Runs are sorted by anchor.  A run
   whose anchor occurs nowhere else has no repeated string.  A run equal to an
   earlier one is repeated as a whole.  The few others go on.
2. Their suffixes are dealt to ranges of leading bytes by sampled splitters, and
   each range is sorted by a multikey quicksort.  Equal neighbours are repeats;
   the first suffix of a range is compared with the last of the range before.

Both sorts break ties by position, so a string found in a third of all documents
is spread over as many ranges as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrelay.llm.scratch import shuffle_width
from keyrelay.sources.workspace import materialize

LENGTH, ANCHOR = 100, 50
#: Suffixes sent on at once.
SUFFIXES_A_BATCH = 50_000
_BYTE_CODES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW = np.uint64(0xFFFFFFFF)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    mixed = left * _LEFT + right * _RIGHT
    return mixed ^ (mixed >> np.uint64(31))


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the hash of the string of that length at every position."""
    doubled = {1: _BYTE_CODES[data]}
    size = 1
    while 2 * size <= max(lengths):
        doubled[2 * size] = _joined(doubled[size][:-size], doubled[size][size:])
        size *= 2
    found = []
    for length in lengths:
        parts = [s for s in sorted(doubled, reverse=True) if length & s]
        count, at = len(data) - length + 1, parts[0]
        hashes = doubled[at][:count]
        for part in parts[1:]:
            hashes = _joined(hashes, doubled[part][at:at + count])
            at += part
        found.append(hashes)
    return found


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchor_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first and last start of each run of a text's strings."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    anchors, strings = string_hashes(np.frombuffer(data, np.uint8), (ANCHOR, LENGTH))
    places = np.arange(len(anchors), dtype=np.uint64)
    at = _window_minimum((anchors & ~_LOW) | places, LENGTH - ANCHOR + 1) & _LOW
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    content = _joined(_joined(strings[first], strings[last]), (last - first).astype(np.uint64))
    return anchors[at[first]], content, first, last


def _emit_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [anchor_runs(t.encode()) for t in batch["text"]]
        anchor, content, first, last = (np.concatenate(c) for c in zip(*found, strict=True))
        yield pd.DataFrame({
            "anchor": anchor.view(np.int64), "content": content.view(np.int64),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f[0]) for f in found]),
            "starts": first << 8 | last - first})


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs, those that are repeated and those whose strings must be compared.

    The first run of its kind in a range may have equals in the range before, so
    kinds at the edges of a range are left to the comparison of strings.
    """
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    anchor, content, doc_id, starts = (c.to_numpy() for c in table.columns)
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_kind = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
    group = np.cumsum(new_anchor) - 1
    kinds = np.bincount(group, new_kind)
    kinds[[0, -1]] = 2
    # A repeated row of the same document starts at the same place, not earlier.
    head = np.maximum.accumulate(np.where(new_kind, np.arange(len(group)), 0))
    same = (doc_id == doc_id[head]) & (starts == starts[head])
    chosen = ~same | (new_kind & (kinds[group] > 1))
    found = pa.table({"doc_id": doc_id[chosen], "first": starts[chosen] >> 8,
                      "last": (starts[chosen] >> 8) + (starts[chosen] & 255),
                      "repeated": ~same[chosen]})
    yield from found.to_batches()


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Stable order of rows of unsigned numbers, sorted column by column among ties only."""
    order = np.argsort(keys[:, 0], kind="stable")
    group = np.cumsum(np.concatenate([[0], np.diff(keys[order, 0]) != 0]))
    for column in range(1, keys.shape[1]):
        tied = np.flatnonzero((np.bincount(group) > 1)[group])
        if not len(tied):
            break
        inner = np.lexsort((keys[order[tied], column], group[tied]))
        order[tied] = order[tied[inner]]
        value, outer = keys[order, column], group
        new = np.concatenate([[False], (outer[1:] != outer[:-1])
                              | ((value[1:] != value[:-1]) & np.isin(np.arange(1, len(group)), tied))])
        group = np.cumsum(new)
    return order


def _emit_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows(leads: list[bytes], found: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        return pd.DataFrame({
            "lead": leads, "doc_id": np.repeat([d for d, _ in found], [len(s) for _, s in found]),
            "start": np.concatenate([s for _, s in found])})

    leads, found = [], []
    for batch in batches:
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            data = text.encode()
            starts = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs]))
            leads += [data[s:s + LENGTH] for s in starts.tolist()]
            found.append((doc_id, starts))
            if len(leads) >= SUFFIXES_A_BATCH:
                yield rows(leads, found)
                leads, found = [], []
    if found:
        yield rows(leads, found)


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of one range, and the range's first and last suffix."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    doc_id, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    leads = np.frombuffer(b"".join(table["lead"].to_pylist()), np.uint8).reshape(-1, LENGTH)
    by_place = np.lexsort((start, doc_id))
    keys = np.pad(leads[by_place], ((0, 0), (0, -LENGTH % 8))).view(">u8").astype(np.uint64)
    order = multikey_order(keys)
    keys, order = keys[order], by_place[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc_id[order] != doc_id[order][head]) | (start[order] != start[order][head])
    again = order[later]
    edges = order[[0, -1]]
    found = pa.table({
        "doc_id": np.append(doc_id[again], doc_id[edges]),
        "start": np.append(start[again], start[edges]),
        "part": np.append(np.full(len(again), -1), [TaskContext.get().partitionId()] * 2),
        "lead": pa.array([None] * len(again) + [leads[e].tobytes() for e in edges], pa.binary())})
    yield from found.to_batches()


def _across_ranges(edges: list) -> list[tuple[int, int]]:
    """First suffixes of ranges that equal the last suffix of the range before."""
    found, before = [], None
    for first, last in zip(edges[::2], edges[1::2], strict=True):
        if before and before.lead == first.lead and before[:2] != first[:2]:
            found.append((first.doc_id, first.start))
        before = last
    return found


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc_id, first, last``: starts of strings of ``LENGTH`` bytes that also start earlier."""
    spark, width = docs.sparkSession, shuffle_width(docs)
    texts = docs.where("doc_id is not null and octet_length(text) >= " + str(LENGTH)).select(
        "doc_id", "text")
    order = ["anchor", "content", "doc_id", "starts"]
    runs = (texts.mapInPandas(_emit_runs, "anchor long, content long, doc_id long, starts long")
            .repartitionByRange(width, *order).sortWithinPartitions(*order))
    found = materialize(runs.mapInArrow(
        _compare_runs, "doc_id long, first long, last long, repeated boolean"), "compared_runs")
    open_runs = found.where("not repeated").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    suffixes = materialize(texts.join(open_runs, "doc_id").mapInPandas(
        _emit_suffixes, "lead binary, doc_id long, start long"), "suffixes")
    compared = materialize(suffixes.repartitionByRange(width, "lead", "doc_id", "start").mapInArrow(
        _compare_suffixes, "doc_id long, start long, part long, lead binary"), "compared_suffixes")
    edges = compared.where("part >= 0").select("doc_id", "start", "lead", "part").collect()
    edges.sort(key=lambda e: (e.part, e.lead, e.doc_id, e.start))
    across = spark.createDataFrame(_across_ranges(edges), "doc_id long, start long")
    starts = compared.where("part < 0").select("doc_id", "start").union(across)
    return found.where("repeated").select("doc_id", "first", "last").union(
        starts.select("doc_id", "start", "start"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            for span in spans if spans is not None else ():
                edges[span["first"]] += 1
                edges[span["last"] + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            spans_gone = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc_id, len(data), int(gone.sum()), spans_gone, data[~gone].tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                           ).astype({"doc_id": "Int64"})


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes).

    A byte is removed if a string of ``LENGTH`` bytes over it also starts
    earlier: in a document with a smaller id, or earlier in the same one.
    Strings are judged on the given texts and never cross documents.  NULL
    texts count as empty; rows with a NULL id stay whole and make no others
    repeats; exactly repeated rows count as one document and are returned each;
    an empty table gives no rows.
    """
    spans = repeated_starts(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
