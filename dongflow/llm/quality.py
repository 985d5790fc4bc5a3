"""A quality classifier: quadratic discriminant analysis over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint, texts

_CAPITALS, _SMALL, _DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
_STOPS = [ord(c) for c in ".,;:'\"-?()"]
_BLANKS = [9, 10, 11, 12, 13, 32]


def document_statistics(text: str) -> list[float]:
    """What a whole text looks like, as numbers spread evenly enough for a normal density.

    Length, word length, and the shares of capitals, digits, exclamation marks, other
    symbols, words repeated at once and distinct words; shares as logarithms. The
    last two are of the line with the largest share of symbols and of capitals.
    """
    words = text.split()
    n = max(1, len(words))

    def shares(part: str) -> tuple[float, float, float, float]:
        raw = np.frombuffer(part.encode("utf-8", "replace"), np.uint8)
        count = np.bincount(raw, minlength=256)
        capitals, letters = count[_CAPITALS].sum(), count[_CAPITALS].sum() + count[_SMALL].sum()
        digits, marks = count[_DIGITS].sum(), count[33]
        other = count[:128].sum() - letters - digits - marks - count[_STOPS].sum() - count[_BLANKS].sum()
        size = max(20, len(raw))
        return capitals / max(20, letters), digits / size, marks / size, other / size

    capitals, digits, marks, symbols = shares(text)
    lines = [shares(line) for line in text.split("\n")] if "\n" in text else [(capitals, digits, marks, symbols)]
    odd = [capitals, digits, marks, symbols, sum(map(eq, words, words[1:])) / n, max(x[2] + x[3] for x in lines), max(x[0] for x in lines)]
    return [
        float(np.log1p(len(words))),
        float(np.log1p(len(text) / n)),
        float(np.log(len(set(words)) + 1) / np.log(n + 1)),
        *(float(np.log(x + 0.01)) for x in odd),
    ]


@dataclass
class QuadraticDiscriminant:
    """Class means with the inverse Cholesky factors of their covariances, worked out once."""

    means: dict[int, np.ndarray]
    whiteners: dict[int, np.ndarray]
    offsets: dict[int, float]
    share: float

    @classmethod
    def fit(cls, moments: dict[int, np.ndarray], shrinkage: float) -> QuadraticDiscriminant:
        """From the summed outer products of (1, statistics) per class.

        Each covariance is shrunk towards the one of both classes together and towards
        a sphere, so that few or equal documents still give a density.
        """
        count = {k: moments[k][0, 0] if k in moments else 0.0 for k in (0, 1)}
        share = (count[1] + 1) / (count[0] + count[1] + 2)
        if not count[0] or not count[1]:
            return cls({}, {}, {}, share)
        means = {k: m[0, 1:] / m[0, 0] for k, m in moments.items()}
        within = {k: m[1:, 1:] / m[0, 0] - np.outer(means[k], means[k]) for k, m in moments.items()}
        pooled = sum(count[k] * within[k] for k in within) / sum(count.values())
        whiteners, offsets = {}, {}
        for k, own in within.items():
            mixed = (1 - shrinkage) * own + shrinkage * pooled
            size = len(mixed)
            mixed = (1 - shrinkage) * mixed + shrinkage * np.eye(size) * (np.trace(mixed) / size + 1e-6)
            factor = np.linalg.cholesky(mixed)
            whiteners[k] = np.linalg.inv(factor)
            offsets[k] = float(np.log(count[k] / sum(count.values())) - np.log(np.diag(factor)).sum())
        return cls(means, whiteners, offsets, share)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not self.means:
            return np.full(len(rows), self.share)
        log = {k: self.offsets[k] - 0.5 * np.square((rows - self.means[k]) @ self.whiteners[k].T).sum(axis=1) for k in (0, 1)}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, shrinkage: float = 0.02, threshold: float = 0.7) -> DataFrame:
    """Score every whole text for quality, as ``labels.quality`` (1 good, 0 bad) marks it.

    ``learn`` is a condition on ``doc_id`` that picks the labelled documents to learn
    from; all of those count. Returns ``doc_id``, ``score`` (the probability of label
    1) and ``predicted`` (1 from ``threshold`` on) for every input row, repeated rows and
    rows without a ``doc_id`` too. Null texts score as empty ones. Null labels teach
    nothing. Where one of the classes has no document, every score is the share of
    label 1, drawn towards a half.
    """

    @F.pandas_udf("array<double>")
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([document_statistics(t) for t in batch])

    rows = checkpoint(texts(docs).select("doc_id", statistics("text").alias("stats")))
    known = labels.select(labels["doc_id"], labels["quality"].cast("int").alias("quality")).where("quality IN (0, 1)")
    taught = rows.where(learn if learn is not None else F.lit(True)).join(known, "doc_id")

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, part in batch.groupby("quality"):
                x = np.column_stack([np.ones(len(part)), np.stack(part["stats"])])
                total = (x.T @ x).ravel()
                yield pd.DataFrame({"label": label, "at": range(len(total)), "total": total})

    found = taught.select("quality", "stats").mapInPandas(sums, "label int, at int, total double")
    table = found.groupBy("label", "at").agg(F.sum("total").alias("total")).toPandas()  # a square of statistics per class
    moments = {}
    for label, part in table.groupby("label"):
        size = int(round(len(part) ** 0.5))
        moments[int(label)] = part.sort_values("at")["total"].to_numpy().reshape(size, size)
    model = QuadraticDiscriminant.fit(moments, shrinkage)

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats)) if len(stats) else [], dtype="float64")

    return rows.select("doc_id", score("stats").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
