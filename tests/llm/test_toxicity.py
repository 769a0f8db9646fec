"""Toxicity: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

from changeflow.llm.toxicity import INSULTS, drop_toxic, learn_toxicity, score_toxicity, text_features


def corpus(n, seed):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        toxic = i % 4 == 0
        words = [rng.choice("lorem ipsum dolor sit amet tu du you".split()) for _ in range(rng.choice([20, 200]))]
        if toxic:
            for word in rng.sample(["idiot", "scum", "zorgwort"], 2):
                words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_accuracy(spark):
    schema, marks = "doc_id long, text string, score double", "doc_id long, toxic int"
    rows, labels = corpus(900, 1)
    model = learn_toxicity(spark.createDataFrame(rows, schema), spark.createDataFrame(labels + [(5000, None), (None, 1)], marks))
    assert "zorgwort" in model.stems
    rows, labels = corpus(200, 2)
    odd = [(900, None, None), (901, "", 0.0), (902, "you idiot scum " * 100_000, 0.0), (None, "lorem", 0.0)]
    df = spark.createDataFrame(rows + odd, schema)
    got = {r.doc_id: r.score for r in score_toxicity(df, model).collect()}
    assert all(0 <= x <= 1 for x in got.values())
    assert sum((got[i] >= 0.7) == bool(t) for i, t in labels) >= 195
    assert got[900] == got[901] < 0.7 <= got[902]
    kept = drop_toxic(df, model)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, x in got.items() if x < 0.7)


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for rows in ([], [(1, 1), (2, 1)]):
        model = learn_toxicity(df, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert [r.score for r in score_toxicity(df, model).collect()] == [float(bool(rows))] * 2
        assert score_toxicity(df.limit(0), model).count() == 0


def test_disguises_and_second_person():
    insults = frozenset(w.encode() for w in INSULTS)
    plain, near, far, hidden = (text_features(t, insults, frozenset()) for t in (
        b"a nice day for you", b"you idiot", b"idiot " + b"and " * 9 + b"you", b"such an 1d10t"))
    assert plain[:5] == [0, 0, 0, 0, 0]
    assert near[3] > 0 and far[3] == 0 and far[0] > 0
    assert hidden[4] == 1 and hidden[0] == 0
