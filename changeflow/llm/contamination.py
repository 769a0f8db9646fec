"""Remove training documents that repeat passages of a benchmark, by suffix arrays."""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, packed, stored

#: Benchmark text that tasks hold at once; a larger benchmark takes several passes.
ITEM_BYTES = 4 << 20

_SPACES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of digits, a-z and any character beyond ASCII."""
    return (text or b"").lower().translate(_SPACES).split()


def suffix_array(ids: np.ndarray, run: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes at ``starts`` by their first ``depth`` words, at least.

    ``run`` is the number of words up to the next 0 of ``ids``, where a suffix
    ends.  Ranks by one word become ranks by two, four and so on.
    """
    part = np.cumsum(ids == 0)
    used = np.zeros(int(part[-1]) + 1, bool)
    used[part[starts]] = True
    at = np.flatnonzero((ids > 0) & used[part])
    rank = np.zeros(len(ids), np.int64)
    rank[at] = ids[at]
    known, length = 0, 1
    while len(at) and length < depth:
        after = np.where(run[at] > length, rank[np.minimum(at + length, len(ids) - 1)], 0)
        distinct, new = np.unique(rank[at] * (rank[at].max() + 1) + after, return_inverse=True)
        rank[at] = new + 1
        if len(distinct) == known:
            break
        known, length = len(distinct), 2 * length
    return starts[np.argsort(rank[starts], kind="stable")]


def _bound(column: np.ndarray, array: np.ndarray, low: np.ndarray, high: np.ndarray,
           word: np.ndarray, after: bool) -> np.ndarray:
    """For each range of the suffix array, where ``word`` begins (or ends) in this column."""
    while (active := low < high).any():
        middle = (low + high) // 2
        # A finished range may stand at a suffix of another range, which can end before this column.
        value = np.zeros_like(word)
        value[active] = column[array[middle[active]]]
        less = active & ((value <= word) if after else (value < word))
        low, high = np.where(less, middle + 1, low), np.where(active & ~less, middle, high)
    return low


class Passages:
    """The suffixes of benchmark items, cut to windows, to be searched in documents.

    An item with fewer words than a window is one window.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.ids: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in plain_words(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                found[tuple(words[start:start + size])].update([] if item is None else [item])
        self.items = list(found.values())
        self.size = np.array([len(w) for w in found], np.int64)
        self.words = np.zeros((len(found), window), np.int64)
        for i, words in enumerate(found):
            self.words[i, :len(words)] = words
        #: Least length of a window that begins with the word; no window begins with id 0.
        self.least = np.full(len(self.ids) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.words[:, 0], self.size)

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of every occurrence in ``ids``, whose last entry is 0."""
        at = np.arange(len(ids))
        end = np.minimum.accumulate(np.where(ids == 0, at, len(ids))[::-1])[::-1]
        run = end - at
        starts = np.flatnonzero(run >= self.least[ids])
        if not len(starts):
            return starts, starts
        array = suffix_array(ids, run, starts, self.words.shape[1])
        window, low = np.arange(len(self.size)), np.zeros(len(self.size), np.int64)
        high = low + len(array)
        done = []
        for k in range(self.words.shape[1]):
            word, column = self.words[window, k], ids[k:]
            low, high = (_bound(column, array, low, high, word, after) for after in (False, True))
            over = (self.size[window] == k + 1) & (low < high)
            done.append((window[over], low[over], high[over]))
            on = (self.size[window] > k + 1) & (low < high)
            window, low, high = window[on], low[on], high[on]
        window, low, high = (np.concatenate(x) for x in zip(*done))
        count = high - low
        first = np.repeat(low - np.cumsum(count) + count, count)
        return np.repeat(window, count), array[first + np.arange(count.sum())]

    def search(self, texts: list[bytes | None]) -> list:
        """Per text: its words, the positions of those inside a window, and the items matched."""
        words, sizes = [], []
        for text in texts:
            own = plain_words(text)
            sizes.append(len(own))
            words.append(np.fromiter(map(self.ids.get, own, repeat(0)), np.int64, len(own)))
            words.append(np.zeros(1, np.int64))
        ids = np.concatenate(words)
        offsets = np.cumsum([0, *(n + 1 for n in sizes)])
        hit, items = [[]] * len(texts), [[]] * len(texts)
        window, position = self.occurrences(ids)
        if len(window):
            change = np.zeros(len(ids) + 1, np.int64)
            np.add.at(change, position, 1)
            np.add.at(change, position + self.size[window], -1)
            covered = np.flatnonzero(np.cumsum(change[:-1]))
            owner = np.searchsorted(offsets, position, "right") - 1
            pairs = np.unique(np.stack([owner, window]), axis=1)
            for text in np.unique(owner):
                a, b = np.searchsorted(covered, [offsets[text], offsets[text + 1]])
                hit[text] = (covered[a:b] - offsets[text]).astype(np.int32)
                a, b = np.searchsorted(pairs[0], [text, text + 1])
                items[text] = sorted(set().union(*(self.items[w] for w in pairs[1, a:b])))
        return [sizes, hit, items]


def _item_blocks(benchmark: DataFrame, item: str, text: str) -> list[list[tuple[str, bytes]]]:
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toDF("item", "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // ITEM_BYTES
    own = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for block in range(blocks):
        yield [(r.item, None if r.text is None else bytes(r.text)) for r in rows.where(own == block).collect()]


def _searched(df: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str,
              window: int, keep: list[str]) -> DataFrame:
    """``df`` with ``_words, _hit, _items``; every block of the benchmark is one pass over it."""
    fields = {"_words": "bigint", "_new_hit": "array<int>", "_new_items": "array<string>"}
    out = df.select(*dict.fromkeys([*keep, text])).withColumns(
        {"_hit": F.array().cast("array<int>"), "_items": F.array().cast("array<string>")})
    for number, items in enumerate(_item_blocks(benchmark, item, item_text)):
        out = stored(out, "searched") if number else out
        out = map_texts(out, text, fields, Passages(items, window).search)
        if number:
            merged = {"_hit": F.array_union("_hit", "_new_hit"), "_items": F.array_union("_items", "_new_items")}
        else:
            merged = {"_hit": F.col("_new_hit"), "_items": F.col("_new_items")}
        out = out.withColumns(merged).drop("_new_hit", "_new_items")
    return out.select(*keep, "_words", "_hit", "_items")


_CONTAMINATED = "size(_hit) > 0 AND 20L * size(_hit) >= _words"


def benchmark_overlap(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """Find every verbatim passage of ``window`` benchmark words in every document.

    The words of a block of whole documents become one suffix array, in which
    every suffix of every benchmark item is looked up by binary search.
    Matches at successive suffixes add up to the longest passages that both share.

    Returns ``id``, ``n_words``, ``hit_words`` (positions of the words inside a
    matched passage), ``items`` (ids of the matched items as sorted strings)
    and ``contaminated``, true if at least 5% of the words are hit.  Null and
    empty texts have no words; a benchmark item without an id still marks
    documents; repeated items count once.
    """
    found = _searched(df, benchmark, text, item, item_text, window, [id])
    return found.select(id, F.col("_words").alias("n_words"), F.col("_hit").alias("hit_words"),
                        F.array_sort("_items").alias("items"), F.expr(_CONTAMINATED).alias("contaminated"))


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", window: int = 13) -> DataFrame:
    """Remove the documents that :func:`benchmark_overlap` calls contaminated; all columns stay."""
    rows, columns = packed(df, text)
    found = _searched(rows, benchmark, "text", item, item_text, window, rows.columns)
    return found.where(f"NOT ({_CONTAMINATED})").select(*columns)
