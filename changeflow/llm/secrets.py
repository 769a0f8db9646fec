"""Find credentials in texts: by known forms, and by tests for random character strings."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, slices, stored

#: Known forms: kind, pattern, and the least length of its last group (or of the match).
FORMS = [
    ("assign", re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE), 6),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 20),
    ("hex", re.compile(rb"[0-9a-f]{24,}"), 24),
]
#: One of these is in every text that holds an assignment.
ASSIGNED = (b"password", b"passwd", b"secret", b"token", b"api")

#: Encodings from the narrowest to the widest; a string has the first that holds all its characters.
DIGITS, LOWER, UPPER = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "decimal": DIGITS, "hex": DIGITS + b"abcdef", "upper hex": DIGITS + b"ABCDEF", "lower": LOWER, "upper": UPPER,
    "base32": UPPER + b"234567", "lower alphanumeric": LOWER + DIGITS, "upper alphanumeric": UPPER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + b"+/", "base64 for urls": UPPER + LOWER + DIGITS + b"-_",
}
STRINGS = re.compile(rb"(?<![A-Za-z0-9+/_\x80-\xff-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![\x80-\xff])")

#: A string whose randomness a test rejects beyond so many standard deviations is none.
REJECTED = 4.0
#: Text whose neighbours are counted at once.
COUNTED_BYTES = 1 << 20
#: Evidence is kept in tenths of -log10(p), up to this.
MOST_EVIDENCE = 3000


#: A pair of characters counts as if the second had also followed so many times at its usual rate.
PRIOR = 10


class WrittenText:
    """How likely ASCII characters follow each other in written text, from counts of ``pairs``."""

    def __init__(self, pairs: np.ndarray):
        self.pairs, self.before, self.after = pairs, pairs.sum(axis=1), pairs.sum(axis=0)

    def level(self, string: np.ndarray) -> float:
        """log10 of the likelihood of a string, as the rest of the text tells it."""
        left, right = string[:-1], string[1:]
        _, place, own = np.unique(left.astype(np.int32) * 128 + right, return_inverse=True, return_counts=True)
        often = np.bincount(string, minlength=128)
        single = (np.maximum(self.after - often, 0) + 1) / (self.after.sum() + 128)
        pairs = np.maximum(self.pairs[left, right] - own[place], 0)
        before = np.maximum(self.before - often, 0)[left]
        return math.log10(single[string[0]]) + np.log10((pairs + PRIOR * single[right]) / (before + PRIOR)).sum()


def evidence(string: bytes, written: WrittenText) -> int:
    """How surely a string is random rather than written text, in tenths of -log10(p).

    Three tests look for departures from random characters of the string's
    encoding: chi-squared against equal counts, the number of runs above and
    below the middle of the alphabet, and the correlation of neighbours.  A
    string that fails one gets 0.  Otherwise its likelihood as random characters
    of any of the encodings is divided by that as ``written`` text.  Written text
    reaches a ratio of r with probability 1 / r at most, which is the p reported.
    """
    string = string.rstrip(b"=")
    alphabet = next((a for a in ENCODINGS.values() if not string.translate(None, a)), None)
    if alphabet is None:
        return 0
    letters, n, k = np.frombuffer(alphabet, np.uint8), len(string), len(alphabet)
    code = np.zeros(256, np.int64)
    code[letters] = np.arange(k)
    characters = np.frombuffer(string, np.uint8)
    level = -n * math.log10(k) - math.log10(len(ENCODINGS)) - written.level(characters)
    if level <= 0:
        return 0
    values = code[characters]
    counts = np.bincount(values, minlength=k).astype(float)
    chi = k / n * (counts ** 2).sum() - n
    if (chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n) > REJECTED:
        return 0
    high = values >= k / 2
    ups = int(high.sum())
    expected = 1 + 2 * ups * (n - ups) / n
    spread = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
    if abs(1 + int((high[1:] != high[:-1]).sum()) - expected) / math.sqrt(spread) > REJECTED:
        return 0
    centred = values - values.mean()
    if abs((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9)) * math.sqrt(n) > REJECTED:
        return 0
    return min(MOST_EVIDENCE, int(10 * level))


def known_spans(text: bytes) -> list[tuple[int, int, str]]:
    """(start, rank, end, kind) of the known forms, in byte offsets."""
    found = []
    lowered = text.lower()
    for rank, (kind, form, least) in enumerate(FORMS):
        if kind == "assign" and not any(word in lowered for word in ASSIGNED):
            continue
        found += [(m.start(), rank, m.end(), kind) for m in form.finditer(text)
                  if len(m[form.groups]) >= least]
    return found


def neighbour_counts(df: DataFrame, text: str) -> np.ndarray:
    """How often each ASCII character follows each other in all texts; others count as character 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(128 * 128, np.int64)
        for batch in batches:
            for part in slices(batch, 0, COUNTED_BYTES):
                joined = b"\n".join(part.column(0).cast(pa.binary()).drop_null().to_pylist())
                for start in range(0, len(joined), COUNTED_BYTES):
                    codes = np.frombuffer(joined[start:start + COUNTED_BYTES + 1], np.uint8).astype(np.int32)
                    codes[codes > 127] = 0
                    total += np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)
        yield pa.RecordBatch.from_arrays([pa.array(range(128 * 128), pa.int32()), pa.array(total)], ["pair", "n"])

    rows = df.select(text).mapInArrow(run, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(128 * 128)
    for row in rows:
        counts[row.pair] = row.n
    return counts.reshape(128, 128)


def code_points(text: bytes, places: list[int]) -> list[int]:
    """How many characters are before each byte offset of a UTF-8 text."""
    if text.isascii() or not places:
        return places
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.r_[0, np.cumsum(begins, dtype=np.int32)][places].tolist()


def cutoffs(tests: list[tuple[int, int, int]], false_share: float) -> dict[int, int]:
    """Least evidence that counts, per length class, by the Benjamini-Hochberg rule.

    ``tests`` holds (length class, evidence, number of strings).  Of the
    strings reported in a class, ``false_share`` are written text at most, in
    expectation.  Evidence is rounded down, so the rule stays on the safe side.
    """
    found = {}
    for size, rows in groupby(sorted(tests, key=lambda t: (t[0], -t[1])), key=lambda t: t[0]):
        rows, reported = list(rows), 0
        total = sum(n for _, _, n in rows)
        for _, level, n in rows:
            reported += n
            if 10 ** (-level / 10) <= false_share * reported / total:
                found[size] = level
    return found


def find_secrets(df: DataFrame, id: str = "doc_id", text: str = "text", false_share: float = 0.01) -> DataFrame:
    """Find credentials in every text.

    Returns ``id`` and ``spans``, an array of ``kind, start, end`` (code
    points, end exclusive) by start: the known forms ``assign``, ``access`` and
    ``hex``, and as ``random`` further strings of 20 or more characters that
    pass a battery of randomness tests, with false discoveries controlled among
    strings of similar length over all texts.  Null and empty texts have none.
    """
    written = WrittenText(neighbour_counts(df, text))

    def scan(texts: list[bytes | None]) -> list:
        columns = [[], [], [], []]
        for value in texts:
            value = value or b""
            found = sorted((*span, MOST_EVIDENCE) for span in known_spans(value))
            starts, ends = [x[0] for x in found], list(accumulate((x[2] for x in found), max))
            for match in STRINGS.finditer(value):
                before = bisect_left(starts, match.end())
                if not before or ends[before - 1] <= match.start():
                    found.append((match.start(), len(FORMS), match.end(), "random", evidence(match[0], written)))
            found.sort()
            for column, own in zip(columns, ([x[3] for x in found], code_points(value, [x[0] for x in found]),
                                             code_points(value, [x[2] for x in found]), [x[4] for x in found])):
                column.append(own)
        return columns

    fields = {"_kind": "array<string>", "_start": "array<int>", "_end": "array<int>", "_level": "array<int>"}
    found = stored(map_texts(df, text, fields, scan, keep=[id])
                   .select(id, F.arrays_zip(*fields).alias("_found")), "secrets")
    size = "CAST(floor(log2(s._end - s._start)) AS INT)"
    tests = (found.selectExpr("explode(_found) AS s").where("s._kind = 'random'")
             .groupBy(F.expr(size).alias("size"), F.col("s._level").alias("level")).count().collect())
    least = cutoffs([tuple(r) for r in tests], false_share)
    real = " OR ".join(["s._kind != 'random'", *(f"({size} = {k} AND s._level >= {v})" for k, v in least.items())])
    return found.select(id, F.expr(f"""transform(filter(_found, s -> {real}),
        s -> named_struct('kind', s._kind, 'start', s._start, 'end', s._end))""").alias("spans"))
