"""Pack tokenised documents into as few training sequences of fixed length as possible.

Only the number of pieces of each length matters for a packing, so the search
runs on those counts: at most one number for each possible length, however
large the corpus is.  The packing found says how many sequences take which
lengths; every piece then gets its place from its turn among the pieces of
its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.texts import slices, stored
from changeflow.llm.vocabulary import ByteTokenizer

#: One way to fill a sequence: how many pieces of which length, the longest first.
Filling = tuple[tuple[int, int], ...]

#: Choices that the search looks at before it keeps the best packing found.
SEARCH_STEPS = 50_000


def fewest_sequences(counts: dict[int, int], size: int) -> int:
    """No packing needs fewer sequences than this.

    Pieces over half a sequence never share one.  Pieces of at least ``small``
    tokens only fit into what those of at most ``size - small`` leave.
    """
    number = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        number[length] = n
    total = number * np.arange(size + 1)
    half = size // 2
    best = 0
    for small in range(half + 1):
        middle = slice(half + 1, size - small + 1)
        free = int(number[middle].sum()) * size - int(total[middle].sum())
        over = int(total[small:half + 1].sum()) - free
        best = max(best, int(number[half + 1:].sum()) + max(0, -(-over // size)))
    return best


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, Filling]]:
    """The packing that puts each piece, longest first, where the least room is left for it."""
    open_: dict[int, Counter] = {size: Counter()}      # room left: fillings and their number
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length and r < size), default=size)
            if room == size:
                each = min(size // length, left)
                filling, number = (), left // each
            else:
                filling, number = next(iter(open_[room].items()))
                each = min(room // length, left)
                number = min(number, left // each)
                open_[room][filling] -= number
                if not open_[room][filling]:
                    del open_[room][filling]
                if not open_[room]:
                    del open_[room]
            open_.setdefault(room - each * length, Counter())[(*filling, (length, each))] += number
            left -= each * number
    return [(number, filling) for fillings in open_.values() for filling, number in fillings.items()]


def fillings(number: np.ndarray, steps: Iterator) -> list[tuple[int, Filling]]:
    """Ways to complete a sequence around the longest piece, as (waste, filling), the least waste first.

    ``number`` holds the pieces left of each length.  Fillings of up to six
    pieces are tried, few long ones first, until nothing is wasted; the one that
    takes the longest piece that fits, again and again, is always among them.
    A filling is dominated if another one is at least as good for every packing
    of the rest: if one more piece fits, or if a longer piece fits in the place
    of one or two of its own.
    """
    size = len(number) - 1
    longest = int(np.flatnonzero(number)[-1])
    number = number.copy()
    number[longest] -= 1
    lengths = np.flatnonzero(number)
    fitting = np.maximum.accumulate(np.where(number > 0, np.arange(size + 1), 0))   # the longest for each room
    found: dict[Filling, int] = {}

    def dominated(own: list[int], waste: int) -> bool:
        places = {0, *own, *(x + y for i, x in enumerate(own) for y in own[i + 1:])}
        longer = ((place, int(fitting[place + waste])) for place in places if place + waste <= size)
        return any(x > place and number[x] > own.count(x) for place, x in longer)

    def add(own: list[int], always: bool = False) -> None:
        waste = size - longest - sum(own)
        if always or not dominated(own, waste):
            found[tuple(sorted(Counter([longest, *own]).items(), reverse=True))] = waste

    def close(chosen: list[int], room: int) -> None:
        """Add the best last two pieces, or one or none, to those chosen."""
        ahead = lengths[:np.searchsorted(lengths, min(room, chosen[-1]), "right")][::-1]
        last = fitting[np.minimum(room - ahead, ahead - (number[ahead] < 2))]
        best = np.argsort(room - ahead - last, kind="stable")[:8]
        for end in zip(ahead[best].tolist(), last[best].tolist()):
            own = [x for x in (*chosen[1:], *end) if x]
            if all(own.count(x) <= number[x] for x in own):
                add(own)

    def extend(chosen: list[int], room: int, more: int) -> None:
        if not more:
            close(chosen, room)
            return
        for x in lengths[:np.searchsorted(lengths, min(room, chosen[-1]), "right")][::-1].tolist():
            if 0 in found.values() or next(steps, None) is None:
                return
            extend([*chosen, x], room - x, more - 1)

    greedy, room = [], size - longest
    while x := next((x for x in lengths[:np.searchsorted(lengths, room, "right")][::-1].tolist()
                     if greedy.count(x) < number[x]), 0):
        greedy.append(x)
        room -= x
    add(greedy, always=True)
    for more in range(4):
        extend([longest], size - longest, more)
        if 0 in found.values():
            break
    return sorted(((waste, filling) for filling, waste in found.items()), key=lambda x: (x[0], len(x[1])))[:8]


def plan_packing(counts: dict[int, int], size: int) -> list[tuple[int, Filling]]:
    """How many sequences get which filling, for ``counts`` pieces of each length.

    The best-fit packing stands until the search finds a better one.  The search
    completes the sequence of the longest piece left, as often as there are
    pieces for it or once, and turns back where the waste so far rules out
    fewer sequences than the best packing has.
    """
    best = best_fit(counts, size)
    fewest = fewest_sequences(counts, size)
    total = sum(length * n for length, n in counts.items())
    used = sum(n for n, _ in best)
    steps = iter(range(SEARCH_STEPS))
    number = np.zeros(size + 1, np.int64)
    number[list(counts)] = list(counts.values())
    # Each entry: pieces left, packing so far, its sequences and its waste.
    waiting = [(number, None, 0, 0)]
    while waiting and used > fewest and next(steps, None) is not None:
        number, packing, sequences, waste = waiting.pop()
        if waste > (used - 1) * size - total:
            continue
        if not number.any():
            used, best = sequences, []
            while packing:
                *entry, packing = packing
                best.append(tuple(entry))
            continue
        for lost, filling in reversed(fillings(number, steps)):
            lengths, each = np.array(filling).T
            for times in sorted({1, int((number[lengths] // each).min())}):
                rest = number.copy()
                rest[lengths] -= each * times
                waiting.append((rest, (times, filling, packing), sequences + times, waste + lost * times))
    return best


def places(packing: list[tuple[int, Filling]]) -> np.ndarray:
    """Where pieces go: rows of length, first turn, pieces a sequence, first sequence and offset, sorted."""
    rows, turns, sequence = [], Counter(), 0
    for times, filling in packing:
        offset = 0
        for length, each in filling:
            rows.append((length, turns[length], each, sequence, offset))
            turns[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def _cut(tokenizer: ByteTokenizer, texts: list[str | None], size: int, end: int) -> tuple[np.ndarray, ...]:
    """Tokens of all texts in a row, and text, number, start and length of each piece."""
    ids = [np.array([*tokenizer.encode(text or ""), end], np.uint32) for text in texts]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    pieces = -(-sizes // size)
    of = np.repeat(np.arange(len(ids)), pieces)
    number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (sizes - (pieces - 1) * size)[of]
    start = np.where(number > 0, first + (number - 1) * size, 0)
    return np.concatenate(ids), of, number, start, np.where(number > 0, size, first)


def pack_documents(df: DataFrame, model: bytes, size: int = 1024, end: int = 2, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Tokenise every whole text, end it with the token ``end``, and pack all of them.

    Texts of more than ``size`` tokens are cut into pieces of ``size``, the
    first of which may be shorter; a null text is empty.  Returns a row for
    each piece: ``piece`` (from 0), ``start`` and ``length`` in its text's
    tokens, ``ids`` (its tokens as little-endian 32-bit numbers), and its place
    in the packing, ``sequence_id`` and ``offset``.  ``keep`` names the columns
    to carry along, all by default; new columns replace those of the same name.
    """
    new = ["piece", "start", "length", "ids", "sequence_id", "offset"]
    kept = [c for c in keep or df.columns if c.lower() not in new]
    source = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{text}`").alias("text"))
    tokenizer = ByteTokenizer(model, special=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                ids, of, number, start, length = _cut(tokenizer, part.column(1).to_pylist(), size, end)
                order = np.argsort(length, kind="stable")
                held = np.bincount(length, minlength=size + 1)
                turn = np.empty(len(of), np.int64)
                turn[order] = np.arange(len(of)) - np.repeat(np.cumsum(held) - held - seen, held)
                seen += held
                ends = np.append(0, np.cumsum(length)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), pa.array(number, pa.int32()), pa.array(start),
                     pa.array(length), pa.array([ids[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary()),
                     pa.repeat(pa.scalar(task, pa.int32()), len(of)), pa.array(turn)],
                    ["row", *new[:4], "task", "turn"])

    schema = T.StructType([T.StructField("row", source.schema["row"].dataType), *T.StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary, task int, turn bigint").fields])
    pieces = stored(source.mapInArrow(cut, schema), "pieces", "zstd")

    # One row for each task and length.
    held = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    counts = {r["length"]: r.n for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = held.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    lengths, firsts, each, sequences, offsets = places(plan_packing(counts, size))
    # As lengths are sorted, a length's rows begin at its first one; turns stay below 2^48.
    keys = lengths << 48 | firsts

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, turn: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 48 | turn.to_numpy(), "right") - 1
        turns = turn.to_numpy() - firsts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + turns // each[at],
                             "offset": offsets[at] + turns % each[at] * lengths[at]})

    placed = pieces.join(earlier, ["task", "length"]).withColumn("place", place("length", F.expr("earlier + turn")))
    return placed.select("row.*", *new[:4], "place.*")
