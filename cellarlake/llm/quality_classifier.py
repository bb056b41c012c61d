"""Quality classifier: a factorisation machine over hashed words, structure
statistics and the text's length.

Besides a weight, every feature has a short vector; two features that occur
together add the product of their vectors. The sum over all pairs is half of
(square of the sum minus sum of the squares), so a text is scored in time
proportional to its distinct words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import Memo, per_batch, with_fields
from .text_features import (binned, hashed, in_fold, sample_ids, sigmoid, structure,
                            training_rows)

WORD_BUCKETS, BINS, STATISTICS = 1 << 14, 12, 9


def features(text: str, buckets: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text. Words share a total weight of 1
    in the squares, statistics have 1 each."""
    words = text.split()
    counts = Counter(words)
    stats = binned(structure(text, words, counts), BINS)
    found = np.fromiter(map(buckets.__getitem__, counts), np.int32, len(counts))
    index = np.concatenate([np.array(stats, np.int32), found + STATISTICS * BINS])
    values = np.ones(len(index), np.float32)
    values[len(stats):] = 1 / np.sqrt(max(len(found), 1))
    return index, values


def _word_buckets() -> Memo:
    return Memo(lambda word: hashed(word.lower(), WORD_BUCKETS))


class FactorisationMachine:
    """Binary classifier with pairwise interactions of low rank."""

    def __init__(self, size: int, rank: int = 6, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.03, (size, rank)).astype("f4")

    def scores(self, index: np.ndarray, values: np.ndarray, starts: np.ndarray):
        """Raw scores of texts whose features lie one after another, and the
        sums of their weighted vectors."""
        weighted = self.vectors[index] * values[:, None]
        sums = np.add.reduceat(weighted, starts)
        squares = np.add.reduceat((weighted ** 2).sum(1), starts)
        linear = np.add.reduceat(self.weights[index] * values, starts)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(1) - squares), sums

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
            epochs: int = 12, batch: int = 128, rate: float = 0.08, decay: float = 1e-4,
            seed: int = 7) -> "FactorisationMachine":
        """Minimise the logistic loss, both classes weighing the same."""
        rng, n = np.random.default_rng(seed), len(rows)
        share = labels.mean()
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        seen_w, seen_v = np.full(len(self.weights), 1e-3, "f4"), np.full(self.vectors.shape, 1e-3, "f4")
        for _ in range(epochs):
            order = rng.permutation(n)
            for at in range(0, n, batch):
                part = order[at:at + batch]
                index = np.concatenate([rows[i][0] for i in part])
                values = np.concatenate([rows[i][1] for i in part])
                lengths = np.array([len(rows[i][0]) for i in part])
                raw, sums = self.scores(index, values, np.cumsum(lengths) - lengths)
                slope = ((sigmoid(raw) - labels[part]) * weight[part] / len(part)).astype("f4")
                self.bias -= rate * float(slope.sum())
                each = np.repeat(slope, lengths) * values
                used, where = np.unique(index, return_inverse=True)
                grad_w = np.bincount(where, each, len(used)) + decay * self.weights[used]
                pulls = each[:, None] * (np.repeat(sums, lengths, axis=0)
                                         - self.vectors[index] * values[:, None])
                grad_v = np.stack([np.bincount(where, p, len(used)) for p in pulls.T], 1) \
                    + decay * self.vectors[used]
                seen_w[used] += grad_w ** 2
                seen_v[used] += grad_v ** 2
                self.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
                self.vectors[used] -= rate * grad_v / np.sqrt(seen_v[used])
        return self


def train_quality(documents: DataFrame, labels: DataFrame, where: Column | None = None,
                  label: str = "quality", rows: int = 4000) -> FactorisationMachine | None:
    """Fit the classifier on at most ``rows`` labelled documents that meet
    ``where``. Without labels of both kinds there is none."""
    @F.pandas_udf("struct<i: array<int>, v: array<float>>")
    def extract(texts):
        import pandas as pd
        buckets = _word_buckets()
        return pd.DataFrame([features(t or "", buckets) for t in texts], columns=["i", "v"])

    ids = sample_ids(labels, label, rows, F.lit(True) if where is None else where)
    sample = training_rows(documents, ids, extract)
    if len(sample) == 0 or sample["label"].nunique() < 2:
        return None
    rows_ = [(np.asarray(x["i"], np.int32), np.asarray(x["v"], "f4")) for x in sample["x"]]
    machine = FactorisationMachine(STATISTICS * BINS + WORD_BUCKETS)
    return machine.fit(rows_, sample["label"].to_numpy(np.float32))


def with_quality_scores(df: DataFrame, machine: FactorisationMachine | None,
                        text: str = "text") -> DataFrame:
    """``df`` with ``score`` (double, 0 to 1; higher is better) of column ``text``.

    Only the text is looked at. A null text counts as empty; without a
    classifier every score is 0.5. Rows are kept as they are, repeats
    included; a column ``score`` of ``df`` is replaced.
    """
    def make():
        buckets = _word_buckets()

        def score(texts):
            if machine is None:
                return [(0.5,)] * len(texts)
            start = np.zeros(1, np.int64)
            return [(float(sigmoid(machine.scores(*features(t, buckets), start)[0])[0]),)
                    for t in texts]
        return score
    return with_fields(df, per_batch(make, "score double")(F.col(text)), ["score"])


def document_quality(documents: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2,
                     least: float = 0.7) -> DataFrame:
    """Quality score of every document and whether it reaches ``least``. Labels
    of documents in the held-out fold are not learnt from."""
    held_out = F.coalesce(in_fold(F.col("doc_id"), folds, fold), F.lit(False))
    machine = train_quality(documents, labels, ~held_out)
    scored = with_quality_scores(documents.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
