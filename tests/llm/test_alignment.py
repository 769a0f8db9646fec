"""Token alignment against plain loops over both tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from changeflow.llm import alignment
from changeflow.llm.alignment import align_tokens
from changeflow.llm.vocabulary import ByteTokenizer, tokenizer_file


def models() -> tuple[bytes, bytes]:
    return tuple(open(tokenizer_file(name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def slow(texts):
    """Per text: sizes, links and groups; written for one token at a time."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    tokens = ByteTokenizer(models()[0]).tokens
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    piece = lambda i: (bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                       else second.id_to_piece(i).replace("▁", " ").encode())
    found = []
    for text in texts:
        a = [(i, tokens[i]) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            found.append(([], [], [], Counter()))
            continue
        ends = []
        for side in (a, b):
            at, own = 0, []
            for _, t in side:
                own.append(at := at + len(t))
            ends.append(own)
        groups, begin = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(side, own) if begin < e <= cut] for side, own in zip((a, b), ends)])
            begin = cut
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        found.append((a, b, groups, links))
    count = Counter(pair for *_, links in found for pair in links)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    name = lambda ids: ",".join(map(str, ids))
    return [(len(a), len(b), len(groups), links.total(), sum(n for p, n in links.items() if count[p] == best[p[0]]),
             sum(n * count[p] for p, n in links.items()), ";".join(f"{name(x)}|{name(y)}" for x, y in groups))
            for a, b, groups, links in found]


def sample() -> list[str | None]:
    rng = random.Random(4)
    parts = ["the ", "The", " cat", "ation", "\n\n", "  ", "\t", "\r\n", "x", "12", "'s", "é", "日本語", "😀", "\x85", " ", ".", "</s>",
             "<|endoftext|>", "----------", "=", "aa" * 9, "Zürich ", "\x00", " ", "\x1c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 30, 200]))) for _ in range(120)]
    return texts + [None, "", " ", "  ", "a ", "a▁b", "the cat", "the cat", "the " * 3000, "ab" * 2000, "\n"]


def test_equals_plain_loops(spark, monkeypatch):
    texts = sample()
    rows = [(i, t, "mine", 1.5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, N_A string, `a.b` double").repartition(3)
    expected = dict(enumerate(slow(texts)))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for block in (alignment.slices, lambda batch, column: (batch.slice(i, 7) for i in range(0, batch.num_rows, 7))):
        monkeypatch.setattr(alignment, "slices", block)
        found = align_tokens(df, *models(), parts=16)
        assert found.columns == ["doc_id", "text", "a.b", *names]
        assert {r.doc_id: tuple(r[n] for n in names) for r in found.collect()} == expected
    hashed = align_tokens(df, *models(), keep=["doc_id"], digest=True)
    assert {r.doc_id: r.groups for r in hashed.collect()} \
        == {i: x[-1] and hashlib.sha256(x[-1].encode()).hexdigest() for i, x in expected.items()}


def test_empty_table_and_texts_without_tokens(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert align_tokens(df.limit(0), *models()).count() == 0
    assert [tuple(r)[2:] for r in align_tokens(df, *models()).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
