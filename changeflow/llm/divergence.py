"""How far the sources of a language differ in their words, in exact whole numbers.

Every source gives each term of its language a share of a billion, smoothed by
two occurrences.  Two sources differ by the sum of ``(p - q)^2 / (p + q)``,
rounded down for each term.

The counts form a matrix of sources by terms that is mostly zero.  It is cut by
terms into shards, and each shard is read as a tree of squares, in which a square
without a count has no branches.  Pairs of sources go down the tree together.
Where both have nothing, all terms cost the same, so that sum is a product; only
squares at the bottom that hold a count of either source are summed term by term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.texts import slices, stored

#: Bytes of a term: letters in lower case, and all of other characters; the rest separates terms.
TERMS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Added to a term's count for each text, above any number of occurrences in one task.
ONE_TEXT = 1 << 44
#: Counts held by a task before it hands them on.
HELD_COUNTS = 500_000
SHARE = 10 ** 9
#: A square of the tree has this many squares along each side, and so many cells at the bottom.
BRANCHES = 4


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts by language, source and term; the term '' stands for the source itself."""
    held: dict[tuple[str, str], dict[bytes, int]] = defaultdict(lambda: {b"": 0})

    def flush() -> pa.RecordBatch:
        sizes = [len(counts) for counts in held.values()]
        of = pa.array(np.repeat(np.arange(len(held)), sizes))
        terms = pa.array([term for counts in held.values() for term in counts], pa.binary()).cast(pa.string())
        packed = np.array([n for counts in held.values() for n in counts.values()], np.int64)
        names = [pa.array([key[i] for key in held], pa.string()).take(of) for i in (0, 1)]
        held.clear()
        return pa.RecordBatch.from_arrays(
            [*names, terms, pa.array(packed % ONE_TEXT), pa.array(packed // ONE_TEXT)],
            ["lang", "source", "term", "n", "texts"])

    size = 0
    for batch in batches:
        for part in slices(batch, 2):
            for lang, source, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                counts = held[lang, source]
                size -= len(counts)
                for term, n in Counter(text.translate(TERMS).split()).items():
                    counts[term] = counts.get(term, 0) + n + ONE_TEXT
                size += len(counts)
                if size > HELD_COUNTS:
                    yield flush()
                    size = 0
    if held:
        yield flush()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SHARE * (count + 2) / total)``, by long division so that no number gets too large."""
    rest, share = counts + 2, np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_distances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The distance of each pair of rows of ``counts``, summed over its columns.

    All columns are first priced as empty for every pair; squares that hold a
    count add what they cost more.
    """
    rows, columns = counts.shape
    empty = shares(np.zeros((rows, 1), np.int64), totals[:, None])
    found = columns * distance(empty, empty.T)

    filled = np.zeros((-(-rows // BRANCHES) * BRANCHES, -(-columns // BRANCHES) * BRANCHES), np.int64)
    filled[:rows, :columns] = counts
    cells = filled.reshape(filled.shape[0] // BRANCHES, BRANCHES, -1, BRANCHES).swapaxes(1, 2)
    levels = [cells.any(axis=(2, 3))]              # which squares hold a count, from the bottom up
    while max(levels[-1].shape) > 1:
        below = levels[-1]
        padded = np.zeros([-(-n // BRANCHES) * BRANCHES for n in below.shape], bool)
        padded[:below.shape[0], :below.shape[1]] = below
        levels.append(padded.reshape(padded.shape[0] // BRANCHES, BRANCHES, -1, BRANCHES).any(axis=(1, 3)))

    # Squares of two groups of rows over the same columns, down to the bottom.
    first, second, column = (np.zeros(1, np.int64) for _ in range(3))
    step = np.arange(BRANCHES)
    for depth in range(len(levels) - 1, -1, -1):
        holds = levels[depth]
        inside = (first < holds.shape[0]) & (second < holds.shape[0]) & (column < holds.shape[1]) & (first <= second)
        first, second, column = first[inside], second[inside], column[inside]
        some = holds[first, column] | holds[second, column]
        first, second, column = first[some], second[some], column[some]
        if depth:
            first, second, column = (np.broadcast_to(x, (len(first), *[BRANCHES] * 3)).ravel() for x in (
                first[:, None, None, None] * BRANCHES + step[:, None, None],
                second[:, None, None, None] * BRANCHES + step[:, None],
                column[:, None, None, None] * BRANCHES + step))

    total = np.ones(len(filled), np.int64)
    total[:rows] = totals
    share = shares(cells, total.reshape(-1, 1, BRANCHES, 1))
    none = shares(np.zeros((len(filled), 1), np.int64), total[:, None]).reshape(-1, BRANCHES)
    more = np.zeros((len(cells), len(cells), BRANCHES, BRANCHES), np.int64)
    for i in range(0, len(first), 1 << 14):
        a, b, c = (x[i:i + (1 << 14)] for x in (first, second, column))
        cost = distance(share[a, c][:, :, None], share[b, c][:, None]).sum(axis=3)
        np.add.at(more, (a, b), cost - BRANCHES * distance(none[a][:, :, None], none[b][:, None]))
    upper = more.swapaxes(1, 2).reshape(len(filled), -1)[:rows, :rows]
    upper = np.triu(upper, 1)
    return found + upper + upper.T


def _compare(top: int):
    def compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
        """Partial distances of all pairs of sources, and each source's own terms, in one shard."""
        lang, names = sources["lang"][0].as_py(), sources["source"].to_pylist()
        terms = sorted(set(counts["term"].to_pylist()))
        matrix = np.zeros((len(names), len(terms)), np.int64)
        row, column = ({x: i for i, x in enumerate(values)} for values in (names, terms))
        matrix[[row[x] for x in counts["source"].to_pylist()],
               [column[x] for x in counts["term"].to_pylist()]] = counts["n"].to_numpy()
        smooth = 2 * sources["terms"][0].as_py()
        totals = sources["total"].to_numpy() + smooth
        found = []
        if terms:
            apart = pair_distances(matrix, totals)
            p = shares(matrix, totals[:, None])
            q = shares(matrix.sum(axis=0), np.array([sources["total"].to_numpy().sum() + smooth]))
            value = np.where((matrix > 0) & (p > q), distance(p, q), -1)
            # Columns are in the order of terms, which settles ties.
            for i, places in enumerate(np.argsort(-value, axis=1, kind="stable")[:, :top].tolist()):
                found += [(names[i], "term", terms[j], int(value[i, j])) for j in places if value[i, j] >= 0]
        else:
            apart = np.zeros((len(names), len(names)), np.int64)
        found += [(x, "pair", y, int(apart[i, j])) for i, x in enumerate(names) for j, y in enumerate(names) if i != j]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array([lang] * len(found), pa.string()), *[pa.array(c, pa.string()) for c in columns[:3]],
                         pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])
    return compare


def audit_sources(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_texts: int = 10, top: int = 10, shards: int = 256) -> DataFrame:
    """Compare the sources of each language by their terms.

    A language keeps the terms found in at least ``least_texts`` of its texts.
    Returns rows ``lang, source, part, item, value, rank``: for the part
    ``pair`` the distance to every other source of the language, and for the
    part ``term`` the ``top`` terms that a source has more often than its
    language, by what they add to the distance between the two.  Equal values
    are ranked by item.  A null text, language or source counts as an empty
    one; a language without kept terms has distances of 0.

    A task holds the counts of all sources of a language for one of ``shards``
    parts of its terms.
    """
    value = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    texts = df.select(value(lang).alias("lang"), value(source).alias("source"), value(text).cast("binary").alias("text"))
    partial = texts.mapInArrow(_term_counts, "lang string, source string, term string, n bigint, texts bigint")
    # One shuffle serves both the counts and the number of texts of a term.
    counts = (partial.repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    everywhere = F.sum("texts").over(Window.partitionBy("lang", "term"))
    kept = stored(counts.withColumn("texts", everywhere).where((F.col("texts") >= least_texts) | (F.col("term") == ""))
                  .drop("texts"), "terms")

    sizes = kept.groupBy("lang").agg(F.countDistinct(F.expr("nullif(term, '')")).alias("terms"))
    sources = (kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(sizes, "lang")
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
               .toDF("lang", "source", "total", "terms", "shard"))
    cut = kept.where("term != ''").withColumn("shard", F.expr(f"CAST(pmod(xxhash64(term), {shards}) AS INT)"))
    found = cut.groupBy("lang", "shard").cogroup(sources.groupBy("lang", "shard")).applyInArrow(
        _compare(top), "lang string, source string, part string, item string, value bigint")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
