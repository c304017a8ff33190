"""SentencePiece encoding against the library itself, on made-up and odd texts."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from keyrelay.llm import piece_codec
from keyrelay.llm.queries import piece_digests

ALPHABET = ["½é", "a", "b", "the", " ", "  ", "\n", "\t", ".", "é", "é", "ﬁ", "Å", "ｶﾞ", "𒀀", "日本", "🙂",
            "▁", "​", "\x01", "\xa0", "½", "한", "하", "0", "<s>"]
TEXTS = ["", " ", "  two  spaces ", "a" * 5000, "日本語テスト 🙂\n\n▁x", None, "plain words", "plain words"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(0, 30))) for _ in range(count)]


def variants(model_path):
    """The model as it is, and with a character map and other rules for spaces."""
    with open(model_path, "rb") as file:
        plain = file.read()
    yield plain
    for rule in ("nmt_nfkc", "nfkc_cf"):
        for trimmed in (True, False):
            proto = ModelProto.FromString(plain)
            proto.normalizer_spec.ParseFromString(
                SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
            proto.normalizer_spec.remove_extra_whitespaces = trimmed
            proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.escape_whitespaces = True
            yield proto.SerializeToString()
    proto.pieces.add(piece="½é", type=piece_codec.USER_DEFINED)
    yield proto.SerializeToString()
    for piece in proto.pieces:  # a model without bytes knows no ids for rare characters
        piece.type = 1 if piece.type == piece_codec.BYTE else piece.type
    proto.trainer_spec.byte_fallback = False
    yield proto.SerializeToString()


def test_ids_and_spans_equal_the_librarys(model_path):
    for model in variants(model_path):
        codec, library = piece_codec.PieceCodec(model), SentencePieceProcessor(model_proto=model)
        for text in random_texts(1500):
            ids, starts = codec.encode(text)
            want = library.encode(text, return_type="proto").pieces
            assert ids.tolist() == [p.id for p in want], text
            assert starts[0] == 0 and starts[-1] == len(text.encode()) * bool(len(ids))
            # The library leaves dropped leading spaces out; here the first piece covers them.
            begins = [(s, p.begin) for s, p in list(zip(starts.tolist(), want))[1:]
                      if not library.is_byte(p.id)]
            assert all(ours == librarys for ours, librarys in begins), text


def test_digests_of_a_table(spark, model_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=model_path)
    got = {r["doc_id"]: tuple(r)[1:] for r in piece_digests(docs, model_path).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        ids = library.encode(text or "")
        assert got[doc_id] == (len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in (
            ",".join(map(str, ids)), library.decode(ids))))
    assert piece_digests(docs.limit(0), model_path).count() == 0


def test_large_texts_come_in_several_batches(spark, model_path, monkeypatch):
    docs = spark.createDataFrame([(i, "some words " * 50) for i in range(20)], "doc_id long, text string")
    monkeypatch.setattr(piece_codec, "TOKENS_A_BATCH", 120)
    assert {r["doc_id"] for r in piece_codec.encode_pieces(docs.coalesce(1), model_path).collect()
            } == set(range(20))
