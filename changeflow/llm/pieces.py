"""SentencePiece vocabularies: varied merge segmentations, and token counts under unigram scores.

Both work on words with the spaces before them, as no piece holds a space
after another character.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from itertools import chain, count

import ahocorasick
import numpy as np
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts

SPACE = "▁"
#: Counts are kept for so many words of at most this length, which takes about 60 MB.
KEPT_WORDS, KEPT_LENGTH = 500_000, 32
#: Words of so many characters are merged one by one.
LONG_WORD = 64
#: Characters of the words that are merged together.
BLOCK_CELLS = 1 << 17


def default_model() -> str:
    """The merge vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces with their scores, and the 256 pieces that stand for single bytes."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.bytes, *(i for i in ids if source.is_control(i) or source.is_unknown(i))}
        self.ids = {source.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: source.get_score(i) for piece, i in self.ids.items()}
        # A line end that is in no piece also separates words, so more of them are alike.
        ends = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.words = re.compile(f" *[^ {ends}]+| +|\n")
        self.costs = {piece: -score for piece, score in self.scores.items()}
        self.text = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes):
            self.text[i] = bytes([value])


class Merges:
    """Which two neighbouring parts of a word make a piece, for whole arrays of parts.

    Parts are numbered: pieces by their id, characters without a piece of their
    own after them, and last the characters that are in no piece.  The pairs
    are one sparse row per left part; the rows are shifted so that they fit
    into each other, so a pair is found by one addition.
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.ids
        parts = dict(pieces)
        for character in sorted({c for piece in pieces for c in piece}):
            parts.setdefault(character, len(vocabulary.text) + len(parts) - len(pieces))
        self.pieces, self.strange = len(vocabulary.text), len(vocabulary.text) + len(parts) - len(pieces)
        self.part = np.full(0x110000, self.strange, np.int32)
        for character in parts:
            if len(character) == 1:
                self.part[ord(character)] = parts[character]
        self.part[ord(" ")], self.part[ord(SPACE)] = parts.get(SPACE, self.strange), self.strange
        ranks = {cost: rank for rank, cost in enumerate(sorted(set(vocabulary.costs.values())))}
        self.rank = np.zeros(self.pieces, np.int32)
        rows: dict[int, dict[int, int]] = defaultdict(dict)
        for piece, number in pieces.items():
            self.rank[number] = ranks[vocabulary.costs[piece]]
            for i in range(1, len(piece)):
                if piece[:i] in parts and piece[i:] in parts:
                    rows[parts[piece[:i]]][parts[piece[i:]]] = number
        self._fit(rows)

    def _fit(self, rows: dict[int, dict[int, int]]) -> None:
        room = 8 * (sum(map(len, rows.values())) + self.strange)
        self.shift = np.zeros(self.strange + 1, np.int32)
        self.left, self.merged = np.full(room + self.strange + 1, -1, np.int32), np.zeros(room + self.strange + 1, np.int32)
        random = np.random.default_rng(0)
        for left, row in sorted(rows.items(), key=lambda r: -len(r[1])):
            right = np.fromiter(row, np.int64)
            shift = 0
            while (self.left[shift + right] >= 0).any():
                shift = int(random.integers(room))
            self.shift[left] = shift
            self.left[shift + right], self.merged[shift + right] = left, list(row.values())

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that the pairs make, or -1."""
        place = self.shift[left] + right
        return np.where(self.left[place] == left, self.merged[place], -1)


def keyed_hash(key: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """A well-mixed 64-bit number for every key and number."""
    mixed = key + np.asarray(number, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class Encoder:
    """Merge segmentation in which some of the merges are skipped, anew for every occurrence of a word.

    Candidates have their turns by score, the leftmost of equals first.  Each
    one is skipped for good with probability ``dropout``, as a hash of
    ``seed``, the text, the word's place in it and the turn decides.  So a text
    is cut alike wherever it is encoded.  All words of a block of texts have
    their next turn at once; only very long ones go through an agenda of their own.
    """

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 0):
        self.model, self.dropout, self.seed = model, dropout, seed
        self.limit = np.uint64(min(int(dropout * 2.0 ** 64), 2 ** 64 - 1))
        self.vocabulary = None

    def __getstate__(self):
        return self.__dict__ | {"vocabulary": None, "merges": None}

    def _ready(self) -> Vocabulary:
        if self.vocabulary is None:
            self.vocabulary = Vocabulary(self.model)
            self.merges = Merges(self.vocabulary)
        return self.vocabulary

    def segment(self, parts: np.ndarray, key: np.uint64) -> np.ndarray:
        """Merge the parts of one word, by an agenda; parts that went into the one before them are -1."""
        merges, size = self.merges, len(parts)
        skips = chain.from_iterable((keyed_hash(key, np.arange(i, i + 256)) < self.limit).tolist() for i in count(0, 256))
        end = list(range(1, size + 1))   # where the part that begins here ends
        start = list(range(-1, size))    # where the part that ends here begins
        first = merges(parts[:-1], parts[1:])
        agenda = [(rank, i, i + 1, i + 2, piece) for i, (piece, rank) in
                  enumerate(zip(first.tolist(), merges.rank[first].tolist())) if piece >= 0]
        heapq.heapify(agenda)
        parts = parts.tolist()
        shift, lefts, merged = merges.shift, merges.left, merges.merged

        def add(left: int, right: int) -> None:
            place = shift[parts[left]] + parts[right]
            if lefts[place] == parts[left]:
                piece = int(merged[place])
                heapq.heappush(agenda, (int(merges.rank[piece]), left, right, end[right], piece))

        while agenda:
            _, left, right, stop, piece = heapq.heappop(agenda)
            if end[left] != right or end[right] != stop or next(skips):
                continue  # one of the two has been merged since, or the merge is skipped
            parts[left], parts[right] = piece, -1
            end[left], end[right], start[stop] = stop, 0, left
            if left:
                add(start[left], left)
            if stop < size:
                add(left, stop)
        return np.array(parts, np.int32)

    def _merge_words(self, parts: np.ndarray, begin: np.ndarray, size: np.ndarray, key: np.ndarray) -> None:
        """Merge words of similar size within ``parts``, one turn of each at a time."""
        merges, n, width = self.merges, len(begin), int(size.max())
        # Column i holds word i; a last row of characters in no piece ends every word.
        row = np.arange(width + 1)[:, None]
        inside = row < size
        place = np.where(inside, begin + row, 0)
        part = np.where(inside, parts[place], merges.strange).astype(np.int32)
        after = np.repeat(np.arange(1, width + 2, dtype=np.int32), n)
        before = np.repeat(np.arange(-1, width, dtype=np.int32), n)
        none = np.int32(2 ** 31 - 1)

        def turn(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            piece = merges(left, right)
            return np.where(piece >= 0, merges.rank[piece] * LONG_WORD + at, none)

        turns = np.full((width + 1, n), none)
        turns[:-1] = turn(part[:-1], part[1:], row[:-1].astype(np.int32))
        part, flat = part.reshape(-1), turns.reshape(-1)
        for number in count():
            best = turns.min(axis=0)
            word = np.flatnonzero(best != none)
            if not len(word):
                break
            at = best[word] % LONG_WORD
            left = at * n + word
            if self.dropout:
                skipped = keyed_hash(key[word], number) < self.limit
                flat[left[skipped]] = none
                word, at, left = (x[~skipped] for x in (word, at, left))
            right = after[left] * n + word
            stop = after[right]
            piece = merges(part[left], part[right])
            part[left], part[right], flat[right] = piece, -1, none
            after[left] = stop
            end = stop * n + word
            before[end] = at
            flat[left] = turn(piece, part[end], at)
            inner = np.flatnonzero(at)
            word, left = word[inner], left[inner]
            at = before[left]
            start = at * n + word
            flat[start] = turn(part[start], piece[inner], at)
        parts[place[inside]] = part.reshape(width + 1, n)[inside]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text; a space is put before it, as the vocabulary expects."""
        vocabulary, merges = self._ready(), self.merges
        code = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        offsets = np.r_[0, np.cumsum(sizes)]
        if not len(code):
            return [np.zeros(0, np.int32) for _ in texts]
        # No piece holds a space after another character.  A line end that is in no piece also separates words.
        space, line = code == 32, (code == 10) & (merges.part[10] == merges.strange)
        first = line | (space & ~np.r_[False, space[:-1]]) | np.r_[False, line[:-1]]
        first[offsets[:-1][sizes > 0]] = True
        begin = np.flatnonzero(first)
        size = np.diff(np.r_[begin, len(code)])
        text = np.searchsorted(offsets, begin, "right") - 1
        keys = np.array([xxhash.xxh64_intdigest(t, self.seed) for t in texts], np.uint64)
        key = keyed_hash(keys[text], begin - offsets[text])
        parts = merges.part[code]
        order = np.argsort(size, kind="stable")
        order = order[np.searchsorted(size[order], 2):]
        long = np.searchsorted(size[order], LONG_WORD)
        for i in order[long:]:
            own = slice(begin[i], begin[i] + size[i])
            parts[own] = self.segment(parts[own], key[i])
        at = 0
        while at < long:
            # As many words as fill a block that stays in the processor's cache.
            words = order[at:min(long, at + BLOCK_CELLS // size[order[at]])]
            self._merge_words(parts, begin[words], size[words], key[words])
            at += len(words)
        return self._ids(parts, code, offsets)

    def _ids(self, parts: np.ndarray, code: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Piece ids per text; characters that are no piece become the pieces of their bytes."""
        left = np.flatnonzero(parts >= 0)
        ids, cuts = parts[left], np.searchsorted(left, offsets)
        spelled = np.flatnonzero(ids >= self.merges.pieces)
        if len(spelled):
            spelling = [chr(c).encode() for c in code[left[spelled]].tolist()]
            length = np.ones(len(ids), np.int64)
            length[spelled] = list(map(len, spelling))
            ends = np.r_[0, np.cumsum(length)]
            own = np.repeat(ids >= self.merges.pieces, length)
            ids = np.repeat(ids, length)
            ids[own] = np.array(self.vocabulary.bytes, np.int32)[np.frombuffer(b"".join(spelling), np.uint8)]
            cuts = ends[cuts]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join(map(self._ready().text.__getitem__, ids))[1:].decode()


def encode_texts(df: DataFrame, encoder: Encoder, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``pieces``, the piece ids of the whole text, ``n_pieces`` and ``lossless``.

    ``lossless`` tells that decoding gave the text again.  An empty text has no
    pieces; for a null text, ``pieces`` is null, with 0 pieces.
    """
    def encode(texts: list[bytes | None]) -> list:
        found = [None if t is None else ids for t, ids in zip(texts, encoder.encode_all([(t or b"").decode() for t in texts]))]
        same = [t is None or encoder.decode(ids.tolist()).encode() == t for t, ids in zip(texts, found)]
        return [found, [0 if ids is None else len(ids) for ids in found], same]

    return map_texts(df, text, {"pieces": "array<int>", "n_pieces": "bigint", "lossless": "boolean"}, encode, keep)


def decode_texts(df: DataFrame, encoder: Encoder, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Replace ``pieces`` by the text that they stand for; null stays null."""
    @F.pandas_udf("string")
    def decoded(column):
        return column.map(lambda ids: None if ids is None else encoder.decode(ids.tolist()))

    return df.withColumn(text, decoded(pieces)).drop(pieces)


class _Kept(dict):
    """Results of a function by word; forgotten when there are too many.  Long words are not kept."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[key] = value
        return value


class Counter:
    """Numbers of pieces in the best segmentation under unigram scores.

    Aho-Corasick lists the pieces inside a word by where they end, the longest
    first.  Of equally good ways to reach a place, the first stays: the one
    whose last piece is longest.  A character without a piece costs 10 more
    than the worst piece and counts as its bytes.
    """

    def __init__(self, model: bytes):
        self.model, self.pieces = model, None

    def __getstate__(self):
        return {"model": self.model, "pieces": None}

    def _ready(self) -> None:
        if self.pieces is None:
            vocabulary = Vocabulary(self.model)
            scores, self.words = vocabulary.scores, vocabulary.words
            self.pieces = ahocorasick.Automaton()
            for piece, score in scores.items():
                self.pieces.add_word(piece, (len(piece), score))
            self.pieces.make_automaton()
            self.single = frozenset(p for p in scores if len(p) == 1)
            self.unknown = min(scores.values()) - 10
            self.kept = _Kept(self.word)

    def word(self, word: str) -> int:
        self._ready()
        word = word.replace(" ", SPACE)
        found = [(end, length, score, 1) for end, (length, score) in self.pieces.iter(word)]
        strange = [(i, 1, self.unknown, len(c.encode())) for i, c in enumerate(word) if c not in self.single]
        if strange:
            found = sorted(found + strange, key=lambda x: x[0])
        best, count = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for end, length, score, pieces in found:
            score += best[end + 1 - length]
            if score > best[end + 1]:
                best[end + 1], count[end + 1] = score, count[end + 1 - length] + pieces
        return count[-1]

    def count(self, text: str) -> int:
        self._ready()
        return sum(map(self.kept.__getitem__, self.words.findall(" " + text.replace(SPACE, " ")))) if text else 0


def count_tokens(df: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of pieces of the whole text; null and empty texts have none."""
    counter = Counter(model)
    return map_texts(df, text, {"n_tokens": "bigint"},
                     lambda texts: [[counter.count((t or b"").decode()) for t in texts]], keep)
