"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np

from changeflow.llm.language import KernelClassifier, learn_languages, predict_language, presence

WORDS = {"en": "the and with that from which have their would there", "de": "der und mit dass von welche haben ihre würde dort",
         "fr": "le et avec que de laquelle avoir leur serait là"}


def corpus(n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lang = list(WORDS)[i % 3]
        rows.append((i, " ".join(rng.choice(WORDS[lang].split(), 12)), lang))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    model = learn_languages(spark.createDataFrame(corpus(300, 1) + [(-1, None, "en"), (-2, "...", "fr"), (-3, "x", None)], schema))
    rows = corpus(90, 2) + [(900, None, "en"), (901, "", None), (902, "12 !?", "de"), (903, "der Würde " * 300_000, "de")]
    got = {r.doc_id: r for r in predict_language(spark.createDataFrame(rows, schema), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:90] + rows[-1:])
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_folded_weights_equal_kernel_products():
    rows = corpus(60, 3)
    matrix, labels = presence([t.encode() for _, t, _ in rows]), [lang for _, _, lang in rows]
    model = KernelClassifier(matrix, labels, 60, 1.0)
    x = matrix / np.sqrt(matrix.sum(axis=1, keepdims=True))
    kernel = x @ x.T  # all rows are landmarks: plain kernel ridge regression
    target = np.where(np.array(labels)[:, None] == np.array(model.classes), 1.0, -1.0)
    exact = kernel @ np.linalg.solve(kernel + np.eye(60), target - target.mean(axis=0)) + target.mean(axis=0)
    best, score = model.predict([t.encode() for _, t, _ in rows])
    assert np.allclose(score, np.clip((1 + exact[np.arange(60), best]) / 2, 0, 1), atol=1e-3)


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert learn_languages(df) is None
    assert [r.lang_pred for r in predict_language(df, None).collect()] == ["und"]
    assert predict_language(df.limit(0), None).count() == 0
