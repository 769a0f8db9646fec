"""Toxicity scores from boosted trees over a few dense text features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, packed, stored

#: English insults; further ones, in any language, are learned from the labels.
INSULTS = """
asshole bastard bitch clown coward cretin degenerate disgusting dumb dumbass fool freak fuck garbage idiot imbecile
jerk liar loser moron pathetic pig psycho retard scum shit slut stupid trash ugly vermin whore worthless wretch
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vos".split()
NEAR = 5
_PEOPLE = frozenset(w.encode() for w in SECOND_PERSON)

_SPACES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Characters written in place of letters.
_DISGUISES = bytes.maketrans(b"013457@$!|", b"oieastasii")

FEATURES = ["insults", "words with learned stems", "distinct insults and stems", "either near a second person",
            "disguised insults", "capitals", "exclamation and question marks", "other punctuation"]


def text_features(text: bytes | None, insults: frozenset[bytes], stems: frozenset[bytes]) -> list[float]:
    """The features of one text: words per thousand, and shares of its characters."""
    text = text or b""
    lowered = text.lower()
    words = lowered.translate(_SPACES).split()
    total, size = max(1, len(words)), max(1, len(text))
    plain = insults.intersection(words)
    lengths = {len(s) for s in stems}
    begun = {k: found for k in lengths if (found := stems.intersection({w[:k] for w in words}))}
    at = [i for i, w in enumerate(words) if w in plain] if plain else []
    stemmed = [i for i, w in enumerate(words) if any(w[:k] in found for k, found in begun.items())] if begun else []
    near = 0
    if at or stemmed:
        people = np.array([i for i, w in enumerate(words) if w in _PEOPLE] or [-NEAR - 1])
        rude = np.array(at + stemmed)
        place = np.searchsorted(people, rude)
        near = int((np.minimum(np.abs(people[np.maximum(place - 1, 0)] - rude),
                               np.abs(people[np.minimum(place, len(people) - 1)] - rude)) <= NEAR).sum())
    disguised = len(insults.intersection(lowered.translate(_DISGUISES).translate(_SPACES).split()) - plain)
    share = lambda characters: (len(text) - len(text.translate(None, characters))) / size
    return [1000 * len(at) / total, 1000 * len(stemmed) / total, float(len(plain) + sum(map(len, begun.values()))),
            1000 * near / total, float(disguised), share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share(b"!?"),
            share(b"\"#$%&'()*+,-./:;<=>@[]^_{|}~")]


@dataclass
class ToxicityModel:
    """Boosted trees and their calibration; without trees, every text gets ``share``."""

    stems: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def with_features(df: DataFrame, text: str, stems: list[str], keep: list[str] | None = None) -> DataFrame:
    insults, more = (frozenset(w.encode() for w in words) for words in (INSULTS, stems))
    found = map_texts(df, text, {"_features": "array<double>"},
                      lambda texts: [[text_features(t, insults, more) for t in texts]], keep)
    return found.withColumn("_features", array_to_vector("_features"))


def word_stems(text: bytes | None, least_rate: float = 0.005) -> tuple[list[str], list[str]]:
    """Beginnings of words, of 3 to 8 letters: all, and those of two words or more and of ``least_rate`` of them."""
    words = re.findall(r"[^\W_]+", (text or b"").decode("utf-8", "replace").lower())
    counts: Counter[str] = Counter()
    for word, n in Counter(words).items():
        for k in range(3, min(len(word), 8) + 1):
            counts[word[:k]] += n
    return list(counts), [stem for stem, n in counts.items() if n >= max(2, least_rate * len(words))]


def learn_stems(sample: DataFrame, text: str, least_share: float = 0.02, purity: float = 0.5) -> list[str]:
    """Beginnings of words that mark toxic texts.

    They are frequent in 2% of the toxic texts at least, and half of the texts
    where they are frequent are toxic.  Further ones occur at all in 4% of the
    toxic texts, and half of the texts with them are toxic.  Of several that
    begin alike one is taken: the longest that is still found in nine tenths of
    the toxic texts that the shortest is found in.  This finds insults in
    languages that inflect or join words.
    """
    toxic = sample.agg(F.sum("_label")).first()[0] or 0
    found = map_texts(sample, text, {"_all": "array<string>", "_often": "array<string>"},
                      lambda texts: list(zip(*map(word_stems, texts))), ["_label"])
    roots: set[str] = set()
    chosen: set[str] = set()
    for column, least in (("_often", 1), ("_all", 2)):
        rows = (found.select("_label", F.explode(column).alias("stem"))
                .groupBy("stem").agg(F.sum("_label").alias("toxic"), F.count("*").alias("n"))
                .where((F.col("toxic") >= least * max(3.0, least_share * toxic)) & (F.col("toxic") >= purity * F.col("n"))))
        # Each text adds at most its own stems, so at most stems per text / least_share / purity rows are left.
        seen = {r.stem: r.toxic for r in rows.collect()}
        for stem in sorted(seen, key=lambda x: (len(x), x)):
            if not any(stem[:k] in roots for k in range(3, len(stem) + 1)):
                roots.add(stem)
                chosen.add(max((x for x in seen if x.startswith(stem) and seen[x] >= 0.9 * seen[stem]),
                               key=lambda x: (len(x), x)))
    return sorted(chosen)


def learn_toxicity(df: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                   sample_rows: int = 8000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit the model on about ``sample_rows`` labelled texts, drawn by a hash of their id.

    Two thirds of the sample teach stems and trees, the rest calibrates scores
    by isotonic regression.  Null labels teach nothing.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(
        F.col(id).alias("_id"), F.col(label).cast("double").alias("_label"))
    total = max(1, marks.count())
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "_id"), F.lit(1_000_000))
    # Small by the draw, so every task may hold it.
    drawn = F.broadcast(marks.where(draw < 1_000_000 * min(1.0, sample_rows / total)))
    texts = df.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    sample = stored(texts.join(drawn, "_id").withColumn("_part", F.pmod(F.xxhash64("_id"), F.lit(3))), "labelled")
    seen = {r._part: r for r in sample.groupBy((F.col("_part") < 2).alias("_part")).agg(
        F.count("*").alias("n"), F.avg("_label").alias("share")).collect()}
    share = sum(r.n * r.share for r in seen.values()) / max(1, sum(r.n for r in seen.values()))
    if len(seen) < 2 or not 0 < seen[True].share < 1:
        return ToxicityModel([], None, None, share)
    stems = learn_stems(sample.where("_part < 2"), "_text")
    ready = stored(with_features(sample, "_text", stems, ["_label", "_part"]), "features").coalesce(4)
    columns = {"featuresCol": "_features", "labelCol": "_label", "predictionCol": "_class"}
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=10, seed=1, **columns)
    boosted.set(boosted.rawPredictionCol, "_raw")
    boosted.set(boosted.probabilityCol, "_probability")
    model = boosted.fit(ready.where("_part < 2"))
    scored = model.transform(ready.where("_part = 2")).select("_label", _probability().alias("_score"))
    calibration = IsotonicRegression(featuresCol="_score", labelCol="_label", predictionCol="_toxicity").fit(scored)
    return ToxicityModel(stems, model, calibration, share)


def _probability():
    return vector_to_array("_probability")[1]


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``name``, the probability from 0 to 1 that the whole text is toxic; null counts as empty."""
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != name.lower()]
    if model.trees is None:
        return df.select(*kept, F.lit(float(model.share)).alias(name))
    found = model.trees.transform(with_features(df, text, model.stems, kept)).withColumn("_score", _probability())
    score = F.least(F.greatest(F.col("_toxicity"), F.lit(0.0)), F.lit(1.0))
    return model.calibration.transform(found).select(*kept, score.alias(name))


def drop_toxic(df: DataFrame, model: ToxicityModel, text: str = "text", cutoff: float = 0.7) -> DataFrame:
    """Remove the texts that score ``cutoff`` or more; all columns stay."""
    rows, columns = packed(df, text)
    return score_toxicity(rows, model, "text", "score").where(F.col("score") < cutoff).select(*columns)
