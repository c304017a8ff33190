"""SentencePiece ids of whole texts, each tied to the bytes it stands for.

A text is normalised here, not by the library: at every character the longest
prefix that the model's compiled character map knows is replaced, and each
byte of the result remembers the source byte it came from.  The library then
segments the normalised text, and every piece is projected back to the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
#: Kinds of pieces in model files.
USER_DEFINED, BYTE = 4, 6
#: A worker hands on its results after so many tokens, which bounds its memory.
TOKENS_A_BATCH = 2_000_000


class CharacterMap:
    """The model's compiled map: a double-array trie of prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4)
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _children(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 512) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and value of the longest known prefix at each start; length 0 if none."""
        lengths, values = np.zeros((2, len(starts)), np.int64)
        at = np.arange(len(starts))
        nodes = np.full(len(starts), self._children(self.units[0]), np.uint32)
        depth = 0
        while len(at):
            inside = starts[at] + depth < len(data)
            at, nodes = at[inside], nodes[inside]
            byte = data[starts[at] + depth]
            units = self.units[nodes ^ byte]
            known = (units & 0x800000FF) == byte
            at, units = at[known], units[known]
            nodes = (nodes ^ byte)[known] ^ self._children(units)
            depth += 1
            ends = (units & 256) > 0
            lengths[at[ends]] = depth
            values[at[ends]] = self.units[nodes[ends]] & 0x7FFFFFFF
        return lengths, values

    def replacement(self, value: int) -> bytes:
        return self.replacements[value:self.replacements.index(b"\0", value)]


class PieceCodec:
    """Encodes and decodes with one model."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark spaces at word ends are not supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefixed, self.trimmed = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = (SPACE if spec.escape_whitespaces else " ").encode()
        whole = sorted((p.piece for p in proto.pieces if p.type == USER_DEFINED), key=len)
        self.whole = re.compile(b"|".join(re.escape(p.encode()) for p in reversed(whole))
                                ) if whole else None
        self.sizes = np.array([1 if p.type == BYTE else len(p.piece.encode())
                               for p in proto.pieces])
        self.decoder = SentencePieceProcessor(model_proto=model)
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown = self.segmenter.unk_id()

    def _replace(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text after the character map, and the source byte of each of its bytes."""
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        lengths, values = self.map.longest(data, starts)
        found = np.flatnonzero(lengths)
        changes = [(int(starts[i]), int(lengths[i]), self.map.replacement(int(values[i])))
                   for i in found]
        if self.whole:
            kept = [(m.start(), len(m[0]), m[0]) for m in self.whole.finditer(data.tobytes())]
            changes = [c for _, c in sorted(
                [((c[0], 0), c) for c in kept] + [((c[0], 1), c) for c in changes])]
        width, taken, end = np.ones(len(data), np.int64), [], 0
        for start, length, text in changes:
            if start >= end:
                end = start + length
                width[start:end] = 0
                width[start] = len(text)
                taken.append((start, text))
        places = np.cumsum(width) - width
        out = np.repeat(data, width)
        for start, text in taken:
            out[places[start]:places[start] + len(text)] = np.frombuffer(text, np.uint8)
        return out, np.repeat(np.arange(len(data)), width)

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text and the source byte of each of its bytes, with the end's."""
        data = np.frombuffer(text.encode(), np.uint8)
        out, source = self._replace(data) if self.map else (data, np.arange(len(data)))
        if self.trimmed:
            space = out == 32
            stays = ~(space & np.concatenate([[True], space[:-1]])) if len(out) else space
            out, source = out[stays], source[stays]
        prefix = self.space if self.prefixed and text else b""
        width = np.where(out == 32, len(self.space), 1)
        norm = prefix + out.tobytes().replace(b" ", self.space)
        source = np.concatenate([np.zeros(len(prefix), np.int64), np.repeat(source, width)])
        while self.trimmed and norm.endswith(self.space):
            norm = norm[:-len(self.space)]
        return norm, np.append(source[:len(norm)], len(data))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's ids, and where each piece starts in its UTF-8 bytes, with the text's end.

        Piece ``i`` covers the bytes from ``starts[i]`` to ``starts[i + 1]``, so the
        pieces cover the whole text in order; without pieces there is only a 0.
        """
        norm, source = self.normalize(text)
        ids = np.array(self.segmenter.encode(norm.decode()), np.int32)
        sizes = self.sizes[ids]
        if self.unknown in ids:  # unlike other pieces, it stands for any text
            pieces = self.segmenter.encode(norm.decode(), out_type=str)
            sizes = np.where(ids == self.unknown, [len(p.encode()) for p in pieces], sizes)
        starts = source[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
        starts[0] = 0
        return ids, starts


@lru_cache(1)
def codec(model_path: str) -> PieceCodec:
    """The worker's codec, kept between tasks."""
    with open(model_path, "rb") as model:
        return PieceCodec(model.read())


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype("<i4")
    return pa.ListArray.from_arrays(ends, np.concatenate(parts).astype("<i4"))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row: ``doc_id``, ``ids`` and ``starts``, the ids of the whole text and their places.

    The ids are those of the model's own library, without begin or end ids.
    ``starts`` has one entry more than ``ids``: piece ``i`` stands for the UTF-8
    bytes from ``starts[i]`` to ``starts[i + 1]`` of the text.  NULL texts count as
    empty and have no ids.  Rows stay as they are, repeated ones and those with a
    NULL ``doc_id`` too; other columns are not read.  Texts of any length are
    encoded whole; a worker holds a few texts at a time beside the longest one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = codec(model_path)
        for batch in batches:
            first, ids, starts, tokens = 0, [], [], 0
            for row, text in enumerate(batch.column("text"), 1):
                found = one.encode(text.as_py() or "")
                ids.append(found[0])
                starts.append(found[1])
                tokens += len(found[0])
                if tokens >= TOKENS_A_BATCH or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[first:row], _lists(ids), _lists(starts)],
                        ["doc_id", "ids", "starts"])
                    first, ids, starts, tokens = row, [], [], 0

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {doc_id}, ids array<int>, starts array<int>")


def decoded(ids: Column | str, model_path: str) -> Column:
    """The text that the model's library makes of a list of ids."""
    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        one = codec(model_path).decoder
        return pd.Series([one.decode(i.tolist()) for i in lists], dtype=object)

    return decode(ids)
