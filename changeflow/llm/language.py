"""Language identification with a string kernel over blended n-grams."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts

#: n-grams of these lengths, in bytes of lower-cased text, are told apart in so many cells.
LENGTHS = (1, 2, 3, 4)
CELLS = 1 << 14
#: Texts whose n-grams are held as a matrix at once, and bytes hashed at once.
ROWS, CHUNK = 256, 1 << 20

#: Letters and bytes beyond ASCII stay; all else separates words.
_PLAIN = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def ngram_presence(text: bytes, cells: np.ndarray) -> None:
    """Set the cells of all n-grams that occur in the text."""
    text = b" " + text.decode("utf-8", "replace").lower().encode().translate(_PLAIN) + b" "
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start:start + CHUNK + max(LENGTHS)], np.uint8).astype(np.uint32)
        for n in LENGTHS:
            size = len(codes) - n + 1
            if size > 0:
                gram = np.full(size, n, np.uint32)
                for i in range(n):
                    gram = (gram + codes[i:i + size]) * np.uint32(2654435761)
                    gram ^= gram >> np.uint32(15)
                cells[gram % CELLS] = True


def presence(texts: list[bytes | None]) -> np.ndarray:
    matrix = np.zeros((len(texts), CELLS), bool)
    for text, row in zip(texts, matrix):
        ngram_presence(text or b"", row)
    return matrix


def _normal(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float32)
    return matrix / np.sqrt(np.maximum(matrix.sum(axis=1, keepdims=True), 1))


class KernelClassifier:
    """One-versus-rest kernel ridge regression on Nystroem features.

    The kernel of two texts is the share of n-grams present in both.  Features
    are kernels with landmark texts, whitened.  As the kernel is a product of
    presence vectors, landmarks and regression fold into one weight per cell
    and class, so a batch of texts is scored by a single matrix product.
    """

    def __init__(self, matrix: np.ndarray, labels: list[str], landmarks: int, ridge: float):
        self.classes = sorted(set(labels))
        x = _normal(matrix)
        marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
        used = values > 1e-6 * values.max()
        whiten = vectors[:, used] / np.sqrt(values[used])
        features = (x @ marks.T) @ whiten
        target = np.where(np.array(labels)[:, None] == np.array(self.classes)[None, :], 1.0, -1.0)
        self.offset = target.mean(axis=0)
        gram = features.T @ features + ridge * np.eye(features.shape[1])
        self.weights = (marks.T @ (whiten @ np.linalg.solve(gram, features.T @ (target - self.offset)))).astype(np.float32)

    def predict(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        scores = np.concatenate([_normal(presence(texts[i:i + ROWS])) @ self.weights + self.offset
                                 for i in range(0, len(texts), ROWS)])
        best = scores.argmax(axis=1)
        return best, np.clip((1 + scores[np.arange(len(best)), best]) / 2, 0, 1)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(b"[A-Za-z]", text) is not None
                           or any(c.isalpha() for c in text.decode("utf-8", "replace")))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id",
                    sample_rows: int = 3000, landmarks: int = 300, ridge: float = 1.0) -> KernelClassifier | None:
    """Fit the classifier on about ``sample_rows`` labelled texts, as many per language where they last.

    Rows are drawn by a hash of their id.  Rows without language or letters
    teach nothing; None if no others are there.
    """
    rows = labelled.where(F.col(lang).isNotNull())
    counts = dict(rows.groupBy(lang).count().collect())
    if not counts:
        return None
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(lang) == name, F.lit(sample_rows / len(counts) / n)).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64(F.lit("languages"), id), F.lit(1_000_000)) < share * 1_000_000)

    def packed(texts: list[bytes | None]) -> list:
        bits = [np.packbits(presence([t])[0]).tobytes() if has_letter(t) else None for t in texts]
        return [bits]

    found = map_texts(drawn, text, {"_cells": "binary"}, packed, keep=[lang, id]).where("_cells IS NOT NULL").collect()
    if not found:
        return None
    found.sort(key=lambda r: (str(r[id]), bytes(r._cells), r[lang]))
    matrix = np.unpackbits(np.frombuffer(b"".join(bytes(r._cells) for r in found), np.uint8)
                           .reshape(len(found), -1), axis=1).astype(bool)
    return KernelClassifier(matrix, [r[lang] for r in found], landmarks, ridge)


def predict_language(df: DataFrame, model: KernelClassifier | None, text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Texts that are null or have no letter, and all texts if there is no model, get ``und`` and 0.
    """
    def predict(texts: list[bytes | None]) -> list:
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        at = [i for i, t in enumerate(texts) if model and has_letter(t)]
        if at:
            for i, best, score in zip(at, *model.predict([texts[i] for i in at])):
                names[i], scores[i] = model.classes[best], float(score)
        return [names, scores]

    return map_texts(df, text, {"lang_pred": "string", "score": "double"}, predict, keep)
