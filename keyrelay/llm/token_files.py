"""Token ids in binary files with random access to every token.

Ids are stored as directly addressable codes.  An id is split into chunks of
eight bits.  Level 0 holds the lowest chunk of every token; a bitmap tells
which tokens go on, and level 1 holds the next chunk of only those, and so on.
A directory of counts every 512 bits finds a token's place on the next level in
constant time, so any token is read without decoding a block around it.

A file holds, in little-endian order: the magic ``DACT``, the number of levels
(uint32), documents and tokens (uint64), then document ids (int64), whether
each has an id (uint8), each document's end in tokens (uint64), and per level
its length (uint64), chunks (uint8), continuation bitmap (uint8, low bit first)
and rank directory (uint64).
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyrelay.llm.scratch import shuffle_width
from keyrelay.sources.workspace import materialize, new_run_dir

MAGIC, BLOCK, END_ID = b"DACT", 512, 0
#: A task starts another file after so many tokens, which bounds its memory.
TOKENS_A_FILE = 16_000_000
#: Words whose ids are remembered by a worker.
REMEMBERED = 2_000_000
MANIFEST = "partition int, part int, path string, documents long, tokens long"


class Encoder:
    """Encodes texts with a byte-level BPE, each distinct word once.

    Such a tokenizer encodes the pieces that its split pattern finds one by
    one, so remembered pieces give the same ids as whole texts do.  Texts that
    hold a special token's string are encoded whole.
    """

    PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
              r"|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = regex.compile(self.PIECES)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit unsigned numbers."""
        if any(s in text for s in self.special):
            return self._ids([text])[0]
        pieces = self.pieces.findall(text)
        new = list(set(pieces).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, list(set(pieces))
            self.known.update(zip(new, self._ids(new), strict=True))
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(path)


def pack(ids: np.ndarray, ends: list[int], doc_ids: list[int | None]) -> bytes:
    """One file's content."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest > 255
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(
            more, np.arange(0, len(more), BLOCK), dtype=np.int64))]) if len(more) else [0]
        levels += [np.uint64(len(rest)), rest.astype("u1"), np.packbits(more, bitorder="little"),
                   np.asarray(ranks, "<u8")]
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = [MAGIC, np.uint32(len(levels) // 4), np.array([len(ends), len(ids)], "<u8"),
            np.array([d or 0 for d in doc_ids], "<i8"),
            np.array([d is not None for d in doc_ids], "u1"), np.array(ends, "<u8")]
    return b"".join(x if isinstance(x, bytes) else x.tobytes() for x in head + levels)


class TokenFile:
    """Reads a file's content; ``token`` and ``tokens`` touch only what they return."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 4
        levels = int(self._take("<u4", 1)[0])
        documents, self.length = map(int, self._take("<u8", 2))
        ids, known = self._take("<i8", documents), self._take("u1", documents)
        self.doc_ids = [int(d) if k else None for d, k in zip(ids, known, strict=True)]
        self.ends = self._take("<u8", documents).astype(np.int64)
        self._levels = []
        for _ in range(levels):
            size = int(self._take("<u8", 1)[0])
            self._levels.append((self._take("u1", size), self._take("u1", -(-size // 8)),
                                 self._take("<u8", 1 + -(-size // BLOCK))))

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, count, self._at)
        self._at += found.nbytes
        return found

    def _rank(self, level: int, at: int) -> int:
        """Continued tokens before a position: a directory entry and at most 64 bytes."""
        _, bits, ranks = self._levels[level]
        block = at // BLOCK
        part = np.unpackbits(bits[block * BLOCK // 8:-(-at // 8)], bitorder="little")
        return int(ranks[block]) + int(part[:at - block * BLOCK].sum())

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, without the last."""
        ids, places = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self._levels):
            ids[places] |= chunks[start:stop].astype("<u4") << (8 * level)
            first = start // 8
            more = np.unpackbits(bits[first:-(-stop // 8)], bitorder="little")[
                start - 8 * first:stop - 8 * first].astype(bool)
            places = places[more]
            if not len(places):
                break
            start = self._rank(level, start)
            stop = start + len(places)
        return ids

    def token(self, at: int) -> int:
        """The id at one position."""
        return int(self.tokens(at, at + 1)[0])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, ordered: bool = True) -> DataFrame:
    """Encode every whole text into files under ``folder``; returns their manifest.

    Each document's ids end with id 0.  With ``ordered`` the documents lie in
    ascending ``doc_id`` order over all files (NULL ids first, repeated ids
    next to each other); otherwise in the order in which they are read, for
    input that is shuffled already.  NULL texts count as empty.  The manifest
    has a row per file with its place in the order, path, documents, tokens and
    ``start``, the tokens in all files before it.

    File names are unique to each attempt of a task, and only files of the
    attempts that succeeded are in the manifest, so lost executors and repeated
    tasks leave no wrong data behind.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        partition, rows = TaskContext.get().partitionId(), []
        chunks: list[bytes] = []
        ends: list[int] = []
        doc_ids: list[int | None] = []

        def close() -> None:
            name = f"{partition:06d}-{len(rows):04d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(np.frombuffer(b"".join(chunks), "<u4"), ends, doc_ids))
            rows.append((partition, len(rows), f"{folder}/{name}", len(ends), ends[-1]))
            for gathered in (chunks, ends, doc_ids):
                gathered.clear()

        end = np.uint32(END_ID).tobytes()
        store.create_dir(root, recursive=True)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                chunks.append(ids)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                if ends[-1] >= TOKENS_A_FILE:
                    close()
        if ends:
            close()
        yield pd.DataFrame(rows, columns=["partition", "part", "path", "documents", "tokens"])

    texts = docs.select("doc_id", "text")
    if ordered:
        texts = texts.repartitionByRange(shuffle_width(docs), "doc_id").sortWithinPartitions(
            "doc_id", "text")
    written = materialize(texts.mapInPandas(write, MANIFEST), "token_manifest")
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents in the files of a manifest: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is the
    checksum of the document's ids as little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as data:
                    file = TokenFile(data.read())
                starts = np.concatenate([[0], file.ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": pd.array(file.doc_ids, "Int64"), "start": starts + start,
                    "n_tokens": file.ends - starts,
                    "ids_crc32": [zlib.crc32(file.tokens(a, b).tobytes())
                                  for a, b in zip(starts, file.ends, strict=True)]})

    return manifest.select("path", "start").repartition(shuffle_width(manifest)).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer: str, ordered: bool = True) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and list what they hold."""
    folder = new_run_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer, folder, ordered))
