"""How the tokens of two tokenizers line up, and how often each pair of tokens meets in a corpus.

A text is cut where tokens of both tokenizers end; the tokens between two cuts
form a group, and all pairs of one token of each side in a group are linked.
A pair's count is the number of documents that link it.

Pairs are counted outside memory.  Each block of texts gives one sorted run
of its pairs, with the number of documents that hold each, split by the first
token and compressed.  One task merges the runs of its tokens; it sees all
pairs of a first token together, so it knows their totals and the highest one
at once, and sends them back to the blocks they came from.  A pair comes once
from a block, however many of its documents hold it.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.texts import slices, stored
from changeflow.llm.vocabulary import WHITE_SPACE, ByteTokenizer

#: Ids of either side are below this.
ID_BITS = 20
#: A place where both tokenizers begin anew: a space after a character that is not white space.
WORD = re.compile(f".[^ ]*(?:(?<=[{WHITE_SPACE}]) [^ ]*)*", re.DOTALL)


def _compress(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length as one compressed run of 32-bit numbers."""
    return zstandard.compress(np.concatenate(arrays).astype(np.uint32).tobytes(), 1)


def _expand(run: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), np.uint32).reshape(columns, -1).astype(np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _begins(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class Aligner:
    """Groups and linked pairs of the texts of a block.

    ``bytes_model`` is the JSON file of a byte-level tokenizer and
    ``pieces_model`` a SentencePiece model that puts a space before a text and
    has no piece with a space after another character.
    """

    def __init__(self, bytes_model: bytes, pieces_model: bytes, parts: int):
        self.first, self.model, self.parts, self.second = ByteTokenizer(bytes_model), pieces_model, parts, None

    def __getstate__(self):
        return {"first": self.first, "model": self.model, "parts": self.parts, "second": None}

    def _ready(self) -> None:
        if self.second is None:
            self.second = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
            tokens = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
            self.tokens = [self.first.tokens, tokens]
            self.sizes = [np.array([len(t) for t in side]) for side in self.tokens]
            # Each id as text, with the mark that follows it inside a group and at its end.
            self.names = [[np.array([f"{i}{mark}" for i in range(len(side))], object) for mark in (",", end)]
                          for side, end in zip(self.tokens, "|;")]

    def _encoded(self, words: list[str]) -> list[list[list[int]]]:
        space = self.second.piece_to_id("▁")
        pieces = self.second.encode([word[1:] for word in words], num_threads=1)
        return [self.first.encode_all(words), [ids if word != " " else [space] for word, ids in zip(words, pieces)]]

    def _lossless(self, words: list[str], encoded: list[list[list[int]]]) -> np.ndarray:
        """Which words both sides give back byte by byte."""
        texts = [word.encode() for word in words]
        good = np.ones(len(words), bool)
        for tokens, side in zip(self.tokens, encoded):
            good &= np.array([b"".join(map(tokens.__getitem__, ids)) == text for text, ids in zip(texts, side)], bool)
        return good

    def words(self, words: list[str]) -> dict[str, np.ndarray]:
        """Groups of different words: sizes by word, links in the order of words, and the groups as text."""
        encoded = self._encoded(words)
        good = self._lossless(words, encoded)
        sizes, ids, ends = [], [], []
        for side, width in zip(encoded, self.sizes):
            side = [x if ok else [] for x, ok in zip(side, good.tolist())]
            sizes.append(np.fromiter(map(len, side), np.int64, len(side)))
            ids.append(np.fromiter(chain.from_iterable(side), np.int64, sizes[-1].sum()))
            ends.append(np.cumsum(width[ids[-1]]))
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, end) for end in ends]
        last = [np.append(np.diff(g) > 0, True)[:len(g)] for g in group]

        held = [np.bincount(g, minlength=len(cuts)) for g in group]
        text = np.empty(len(ids[0]) + len(ids[1]), object)
        places = [np.arange(len(ids[0])) + _begins(held[1])[group[0]],
                  np.arange(len(ids[1])) + np.cumsum(held[0])[group[1]]]
        for place, own, end, (inner, outer) in zip(places, ids, last, self.names):
            text[place] = np.where(end, outer[own], inner[own])
        bounds = np.append(0, np.cumsum(sizes[0] + sizes[1])).tolist()
        parts = text.tolist()

        # Repeated ids of a group count once here, with their number.
        different = [np.unique(g << ID_BITS | own, return_counts=True) for g, own in zip(group, ids)]
        own = [keys & (1 << ID_BITS) - 1 for keys, _ in different]
        each = [np.bincount(keys >> ID_BITS, minlength=len(cuts)) for keys, _ in different]
        links = each[0] * each[1]
        of = np.repeat(np.arange(len(cuts)), links)
        turn = _ranges(np.zeros(len(cuts), np.int64), links)
        left = _begins(each[0])[of] + turn // each[1][of]
        right = _begins(each[1])[of] + turn % each[1][of]
        a, b = own[0][left], own[1][right]

        word = np.repeat(np.arange(len(words)), sizes[0])[last[0]]   # of each group
        return {"good": good, "n_a": sizes[0], "n_b": sizes[1], "n_groups": np.bincount(word, minlength=len(words)),
                "n_links": np.bincount(word, held[0] * held[1], len(words)).astype(np.int64),
                "pairs": (a % self.parts << ID_BITS | a) << ID_BITS | b,
                "times": different[0][1][left] * different[1][1][right],
                "pairs_of": np.bincount(word, links, len(words)).astype(np.int64),
                "groups": ["".join(parts[i:j]) for i, j in zip(bounds, bounds[1:])]}

    def block(self, texts: list[str | None], digest: bool) -> tuple[list, list]:
        """Columns of the texts, and the block's runs as (part, run)."""
        self._ready()
        found = [WORD.findall(" " + text) if text else [] for text in texts]
        numbers: dict[str, int] = {}
        codes = [[numbers.setdefault(word, len(numbers)) for word in words] for words in found]
        del found
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        flat = np.fromiter(chain.from_iterable(codes), np.int64, sizes.sum())
        words = self.words(list(numbers))
        doc = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(doc, ~words["good"][flat], len(texts)) == 0
        flat, doc = flat[whole[doc]], doc[whole[doc]]
        sums = [np.bincount(doc, words[name][flat], len(texts)).astype(np.int64)
                for name in ("n_a", "n_b", "n_groups", "n_links")]
        groups = ["".join(map(words["groups"].__getitem__, own))[:-1] if ok else ""
                  for own, ok in zip(codes, whole.tolist())]
        if digest:
            groups = [text and hashlib.sha256(text.encode()).hexdigest() for text in groups]

        # Links by text: first its different words, then their pairs.
        pairs, pair = np.unique(words["pairs"], return_inverse=True)
        held, often = np.unique(doc << 32 | flat, return_counts=True)
        doc, word = held >> 32, held & (1 << 32) - 1
        each = words["pairs_of"][word]
        links = _ranges(_begins(words["pairs_of"])[word], each)
        keys, at = np.unique(np.repeat(doc, each) << 32 | pair[links], return_inverse=True)
        times = np.bincount(at, words["times"][links] * np.repeat(often, each), len(keys)).astype(np.int64)
        doc, pair = keys >> 32, keys & (1 << 32) - 1
        ends = np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
        linked = [_compress(np.diff(pair[i:j], prepend=0), times[i:j]) for i, j in zip(ends, ends[1:])]

        docs = np.bincount(pair, minlength=len(pairs))
        part = pairs >> 2 * ID_BITS
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(pairs)).tolist()
        mask = (1 << ID_BITS) - 1
        runs = [(int(part[i]), _compress(pairs[i:j] >> ID_BITS & mask, pairs[i:j] & mask, docs[i:j]))
                for i, j in zip(cuts, cuts[1:])]
        return [*sums, groups, linked], runs


def merge_runs(runs: list[bytes]) -> list[bytes]:
    """For each run, the total count of its pairs and whether it is the highest of their first token."""
    runs = [_expand(run, 3) for run in runs]
    found = [np.zeros((2, run.shape[1]), np.int64) for run in runs]

    def tokens(number: int) -> Iterator[tuple[int, int, int, int]]:
        first = runs[number][0]
        cuts = np.append(np.flatnonzero(np.diff(first, prepend=-1)), len(first)).tolist()
        return ((int(first[i]), number, i, j) for i, j in zip(cuts, cuts[1:]))

    for _, places in groupby(heapq.merge(*map(tokens, range(len(runs)))), itemgetter(0)):
        places = list(places)
        second, docs = (np.concatenate([runs[n][row, i:j] for _, n, i, j in places]) for row in (1, 2))
        _, at = np.unique(second, return_inverse=True)
        total = np.bincount(at, docs).astype(np.int64)
        both = np.stack([total, total == total.max()])[:, at]
        begin = 0
        for _, n, i, j in places:
            found[n][:, i:j] = both[:, begin:begin + j - i]
            begin += j - i
    return [zstandard.compress(x.tobytes(), 1) for x in found]


def _merge_part(table: pa.Table) -> pa.Table:
    return pa.table({"block": table["block"], "part": table["part"],
                     "totals": pa.array(merge_runs(table["run"].to_pylist()), pa.binary())})


def _support(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Add to the documents of a block what the whole corpus says about their links."""
    totals = totals.sort_by("part")["totals"].to_pylist()
    total, best = np.concatenate([np.frombuffer(zstandard.decompress(t), np.int64).reshape(2, -1) for t in totals]
                                 or [np.zeros((2, 0), np.int64)], axis=1)
    n_best, count_sum = [], []
    for run in docs["links"].to_pylist():
        step, times = _expand(run, 2)
        pair = np.cumsum(step)
        n_best.append(int(best[pair] @ times))
        count_sum.append(int(total[pair] @ times))
    return pa.table([docs["row"], *[docs[name] for name in COUNTS], pa.array(n_best, pa.int64()),
                     pa.array(count_sum, pa.int64()), docs["groups"]], ["row", *COUNTS, "n_best", "count_sum", "groups"])


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(df: DataFrame, bytes_model: bytes, pieces_model: bytes, text: str = "text",
                 keep: list[str] | None = None, digest: bool = False, parts: int = 1024) -> DataFrame:
    """Line up the tokens of both tokenizers in every whole text.

    Adds the numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    ``n_best`` (links whose count is the highest of their first token, ties
    included), ``count_sum`` (the counts of all links) and ``groups``: ids as
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that text.  Texts
    that are null, empty or not given back byte by byte by both tokenizers have
    no tokens: zeros and an empty ``groups``.  ``keep`` names the columns to
    carry along, all by default; new columns replace those of the same name.

    The runs of one part meet in one task.  Together they take about a fifth of
    the size of the texts, so use more parts (up to one for each token) for a
    corpus of many terabytes.
    """
    new = {*COUNTS, "n_best", "count_sum", "groups"}
    kept = [c for c in keep or df.columns if c.lower() not in new]
    source = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{text}`").alias("text"))
    aligner = Aligner(bytes_model, pieces_model, parts)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for cut in slices(batch, 1):
                number += 1
                columns, runs = aligner.block(cut.column(1).to_pylist(), digest)
                size = cut.num_rows
                yield pa.RecordBatch.from_arrays(
                    [cut.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(columns[4], pa.string()),
                     pa.array(columns[5], pa.binary()), pa.array([number] * size, pa.int64()),
                     pa.nulls(size, pa.int32()), pa.nulls(size, pa.binary())], names)
                if runs:
                    size = len(runs)
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(size, cut.column(0).type), *[pa.nulls(size, pa.int64())] * 4,
                         pa.nulls(size, pa.string()), pa.nulls(size, pa.binary()), pa.array([number] * size, pa.int64()),
                         pa.array([p for p, _ in runs], pa.int32()), pa.array([r for _, r in runs], pa.binary())], names)

    names = ["row", *COUNTS, "groups", "links", "block", "part", "run"]
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    row = [T.StructField("row", source.schema["row"].dataType)]
    schema = T.StructType(row + T.StructType.fromDDL(
        f"{counts}, groups string, links binary, block bigint, part int, run binary").fields)
    both = stored(source.mapInArrow(align, schema), "aligned")
    totals = (both.where("part IS NOT NULL").select("block", "part", "run").groupBy("part")
              .applyInArrow(_merge_part, "block bigint, part int, totals binary"))
    docs = both.where("part IS NULL").drop("part", "run")
    result = T.StructType(row + T.StructType.fromDDL(
        f"{counts}, n_best bigint, count_sum bigint, groups string").fields)
    found = docs.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_support, result)
    return found.select("row.*", *[c for c in found.columns if c != "row"])
