"""Packings against exhaustive search, and packed documents put together again."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from changeflow.llm.packing import fewest_sequences, pack_documents, plan_packing
from changeflow.llm.vocabulary import tokenizer_file


def fewest(pieces: list[int], size: int) -> int:
    """The best packing, found by trying every sequence for every piece."""
    best = len(pieces)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[at]}:
            rest = list(rooms)
            rest[rest.index(room)] -= pieces[at]
            place(at + 1, rest)
        place(at + 1, [*rooms, size - pieces[at]])

    place(0, [])
    return best


def test_packings_of_few_pieces_are_the_best():
    rng = random.Random(1)
    for _ in range(300):
        size = rng.choice([10, 20, 50, 100])
        range_ = (1, size) if rng.random() < 0.3 else (size // 5 + 1, size // 2 + 1)
        counts = Counter(rng.randint(*range_) for _ in range(rng.randint(0, 11)))
        packing = plan_packing(counts, size)
        packed = Counter()
        for times, filling in packing:
            assert sum(length * each for length, each in filling) <= size
            packed.update({length: each * times for length, each in filling})
        assert packed == counts
        used = sum(times for times, _ in packing)
        assert fewest_sequences(counts, size) <= used == fewest(sorted(counts.elements(), reverse=True), size)


def test_a_billion_pieces_take_hardly_more_room_than_they_must():
    rng = random.Random(2)
    counts = {length: rng.randrange(2_000_000) for length in range(1, 1025)}
    used = sum(times for times, _ in plan_packing(counts, 1024))
    assert used <= 1.001 * fewest_sequences(counts, 1024)


def test_documents_can_be_read_from_the_sequences(spark):
    rng = random.Random(3)
    words = ["the", "Zürich", "\n", "  ", "日本", "x" * 40, "<|endoftext|>", "1234"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 40, 300]))) for _ in range(150)]
    texts += [None, "", " " * 150_000, "a b c", "a b c"]
    rows = [(i, text, "mine") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Piece string").repartition(4)
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as file:
        model = file.read()
    packed = pack_documents(df, model, size=64)
    assert packed.columns == ["doc_id", "text", "piece", "start", "length", "ids", "sequence_id", "offset"]

    library = Tokenizer.from_str(model.decode())
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, ids))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    for i, text in enumerate(texts):
        tokens = library.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(documents[i])
        assert [number for number, *_ in own] == list(range(-(-len(tokens) // 64)))
        assert all(len(ids) == 64 for *_, ids in own[1:])
        for _, start, ids in own:
            assert tokens[start:start + len(ids)] == ids
    assert pack_documents(df.limit(0), model).count() == 0
