"""Quality rules whose cutoffs come with a proven limit on good documents lost."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, stored

SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"'(),-./:;?[]_{}~"
CAPITALS = bytes(range(65, 91))
REPEAT_WINDOW = 5

FIELDS = {name: "bigint" for name in (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals")}

#: Shares that are high in bad texts.
MEASURES = {
    "symbols": "n_symbols / word_chars",
    "marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
#: Cutoffs that are tried, from the mildest to the strictest; below the last, a text is likelier good.
CUTOFFS = [0.99, 0.98, 0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.55, 0.5]
#: One labelled text in so many teaches badness; the others prove cutoffs.
TEACHING = 4


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur twice or more."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    number = lambda left, right: np.unique(left << 32 | right, return_inverse=True)[1]
    pair = number(word[:-1], word[1:])
    window = number(number(pair[:-3], pair[2:-1]), word[4:])
    again = np.flatnonzero(np.bincount(window)[window] > 1)
    change = np.zeros(len(words) + 1, np.int8)
    change[again] = 1
    change[again + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change[:-1], dtype=np.int64)))


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``; words are runs without ASCII white space."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda characters: len(joined) - len(joined.translate(None, characters))
    return (len(words), len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace")), count(SYMBOLS),
            len(lines), len(lines) - len(set(lines)), repeated_words(words), count(MARKS), count(CAPITALS))


def text_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts in ``FIELDS`` for every whole text; null counts as empty."""
    def counts(texts: list[bytes | None]) -> list:
        return list(zip(*map(text_counts, texts)))

    return map_texts(df, text, FIELDS, counts, keep)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Bin(n, p), summed down from k until terms no longer count."""
    if k >= n * p:
        return 1.0  # more than the expected number: never evidence for a smaller rate
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def learn_badness(labelled: DataFrame) -> str:
    """SQL for how likely a text with given ``MEASURES`` is bad, if half of all texts were.

    ``labelled`` has the measures and ``bad`` (0 or 1).  No measure speaks for a
    text, however high.  Without texts of both kinds, nothing is bad.
    """
    seen = {r.bad: r.n for r in labelled.groupBy("bad").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        return "0D"
    weight = F.when(F.col("bad") == 1, 1 / seen[1]).otherwise(1 / seen[0]) * (sum(seen.values()) / 2)
    rows = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(labelled.withColumn("weight", weight))
    least = Matrices.dense(1, len(MEASURES), [0.0] * len(MEASURES))
    model = LogisticRegression(labelCol="bad", weightCol="weight", regParam=0.001, lowerBoundsOnCoefficients=least).fit(rows)
    terms = "".join(f" + {float(w)!r}D * {m}" for m, w in zip(MEASURES, model.coefficients))
    return f"1 / (1 + exp(-({float(model.intercept)!r}D{terms})))"


def safe_cutoffs(good: DataFrame, stratum: str, loss: float, doubt: float) -> dict[str, float]:
    """Per stratum, the strictest cutoff of ``badness`` proven to reject few good texts.

    ``good`` holds labelled good texts that did not teach badness.  Cutoffs are
    tested from the mildest on, each by the exact binomial probability of
    losing as few texts as it does if the true rate were above ``loss``; the
    first failure ends the sequence.  ``doubt`` is shared out among the strata,
    so with probability 1 - ``doubt`` none loses more than ``loss`` of its good texts.
    """
    lost = [F.count_if(F.col("badness") > c).alias(f"lost_{i}") for i, c in enumerate(CUTOFFS)]
    rows = good.groupBy(stratum).agg(F.count("*").alias("n"), *lost).collect()
    found: dict[str, float] = {}
    for row in rows:
        for i, cutoff in enumerate(CUTOFFS):
            if binomial_tail(row[f"lost_{i}"], row["n"], loss) > doubt / len(rows):
                break
            found[row[stratum]] = cutoff
    return found


def judge_quality(df: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang",
                  label: str = "quality", loss: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Judge every text by fixed rules and by a cutoff that labelled texts have proven safe.

    Returns ``id``, the counts in ``FIELDS``, ``base_failed`` (fewer than 10
    words, or over a fifth of the words in repeated windows), ``badness`` (0 to
    1, learned from a part of the labels) and ``kept``.  ``labels`` has ``id``
    and ``label`` (1: good, 0: bad; null teaches nothing).  Texts of a stratum
    without enough labels for a proof are judged by the fixed rules alone, as
    are null texts; a null stratum is a stratum of its own.
    """
    source = df.select(F.col(id).alias("id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                       F.col(text).alias("text"))
    counts = text_statistics(source, "text", keep=["id", "stratum"])
    measures = {m: F.expr(f"coalesce(try_divide({e.replace(' / ', ', ')}), 0D)") for m, e in MEASURES.items()}
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    counts = stored(counts.withColumns(measures).withColumn("base_failed", failed), "quality")
    marks = labels.groupBy(F.col(id).alias("id")).agg((1 - F.min(label)).alias("bad")).where("bad IN (0, 1)")
    labelled = stored(counts.where("NOT base_failed").join(marks, "id"), "labelled_quality")
    teaches = F.pmod(F.xxhash64(F.lit("quality"), "id"), F.lit(TEACHING)) == 0
    badness = F.expr(learn_badness(labelled.where(teaches)))
    proof = labelled.where(~teaches & (F.col("bad") == 0)).withColumn("badness", badness)
    limits = df.sparkSession.createDataFrame(list(safe_cutoffs(proof, "stratum", loss, doubt).items()),
                                             "stratum string, most double")
    kept = F.expr("NOT (base_failed OR coalesce(badness > most, false))")
    return (counts.join(limits, "stratum", "left").withColumn("badness", badness).withColumn("kept", kept)
            .select(F.col("id").alias(id), *FIELDS, "base_failed", "badness", "kept"))
