"""Segmentations and counts against the SentencePiece library."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2

from changeflow.llm import pieces
from changeflow.llm.pieces import Counter, Encoder, count_tokens, decode_texts, default_model, encode_texts, keyed_hash


@pytest.fixture(scope="module")
def model():
    with open(default_model(), "rb") as file:
        return file.read()


def texts():
    rng = random.Random(6)
    words = ["The", "internationalisation", "été", "Größe", " ", "  ", "\n", "\t", "x", "1234", "!!", "日本", "😀", "\x00", "aaaa"]
    return ["", " ", "a", "   b"] + ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(20)) for _ in range(200)]


def test_without_dropout_equals_the_library(model):
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), Encoder(model, 0)
    for text in texts():
        assert encoder.encode(text).tolist() == library.encode(text), repr(text)


def one_by_one(encoder, text):
    """Cut each word by looking through all its neighbours at every turn."""
    vocabulary, ids, at = encoder._ready(), [], 0
    key = np.array([xxhash.xxh64_intdigest(text, encoder.seed)], np.uint64)
    for word in vocabulary.words.findall(" " + text) if text else []:
        parts, skipped, turn = [("▁" if c == " " else c, i) for i, c in enumerate(word)], set(), 0
        while True:
            pairs = [(vocabulary.costs[a + b], i, j) for (a, i), (b, j) in zip(parts, parts[1:])
                     if a + b in vocabulary.costs and (a + b, i, j) not in skipped]
            if not pairs:
                break
            _, left, right = min(pairs)
            k = [i for _, i in parts].index(left)
            merged = parts[k][0] + parts[k + 1][0]
            if keyed_hash(keyed_hash(key, at), turn)[0] < encoder.limit:
                skipped.add((merged, left, right))
            else:
                parts[k:k + 2] = [(merged, left)]
            turn += 1
        for part, _ in parts:
            ids += [vocabulary.ids[part]] if part in vocabulary.ids else [vocabulary.bytes[b] for b in part.encode()]
        at += len(word)
    return ids


def test_turns_taken_together_equal_turns_taken_one_by_one(model, monkeypatch):
    encoder = Encoder(model, 0.2, seed=3)
    some = [*texts(), "internationalisation" * 5 + " b", "n" * 100]
    together = [ids.tolist() for ids in encoder.encode_all(some)]
    assert together == [one_by_one(encoder, t) for t in some]
    monkeypatch.setattr(pieces, "LONG_WORD", 2)
    assert together == [ids.tolist() for ids in encoder.encode_all(some)]


def test_dropout_varies_by_seed_and_is_lossless(model, spark):
    one, other = Encoder(model, 0.2, seed=1), Encoder(model, 0.2, seed=2)
    rows = [(i, t, 1) for i, t in enumerate([*texts(), None, "a▁b ▁", "word " * 100_000, "y" * 200_000])]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    got = {r.doc_id: r for r in encode_texts(df, one).collect()}
    assert all(r.lossless for r in got.values())
    assert got[len(texts())].pieces is None
    assert [got[i].pieces for i in range(50)] == [one.encode(t).tolist() for t in texts()[:50]]
    assert sum(got[i].pieces != other.encode(t).tolist() for i, t in enumerate(texts())) > 150
    back = decode_texts(encode_texts(df, one, keep=["doc_id"]), one)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t for i, t, _ in rows}
    assert encode_texts(df.limit(0), one).count() == 0


def test_counts_equal_the_library(model, spark):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), Counter(model)
    for text in texts():
        assert counter.count(text) == len(library.encode(text)), repr(text)
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a b", None)], "doc_id long, text string, n_tokens string")
    assert [r.n_tokens for r in count_tokens(df, model).orderBy("doc_id").collect()] == [0, 0, counter.count("a b")]


def test_every_occurrence_of_a_long_word_is_cut_anew(model):
    encoder, text = Encoder(model, 0.1), "internationalisation " * 300
    ids = encoder.encode(text).tolist()
    starts = [i for i, piece in enumerate(ids) if encoder.vocabulary.text[piece][:1] == b" "]
    assert len({tuple(ids[a:b]) for a, b in zip(starts, starts[1:])}) > 20
    assert ids == Encoder(model, 0.1).encode(text).tolist()


def test_every_occurrence_of_a_word_is_cut_anew(model):
    encoder = Encoder(model, 0.1)
    for word, least in (("internationalisation ", 20), ("things ", 4)):
        ids = encoder.encode(word * 300).tolist()
        starts = [i for i, piece in enumerate(ids) if encoder.vocabulary.text[piece][:1] == b" "]
        assert len({tuple(ids[a:b]) for a, b in zip(starts, starts[1:])}) >= least
        assert ids == Encoder(model, 0.1).encode(word * 300).tolist()
