"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too. With the share of toxic documents
(the class prior) known, the risk on clean text is the risk of calling
unlabelled text clean minus the prior times that of calling toxic text clean.
On a flexible model that difference can fall below zero, a sign of
overfitting; then the step goes the other way (the non-negative estimator).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import per_batch, with_fields
from .text_features import WordParts, in_fold, sample_ids, sigmoid, training_rows

BUCKETS = 1 << 18


def features(text: str, parts: WordParts) -> np.ndarray:
    """Numbers of the distinct word parts that occur in a text."""
    found: set[int] = set()
    found.update(*map(parts.__getitem__, set(text.lower().split())))
    return np.fromiter(found, np.int32, len(found))


def telling_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                     least_rows: int = 4, least_share: float = 0.5) -> np.ndarray:
    """Features of which at least ``least_share`` of the documents that hold
    them are toxic. Unlabelled text gives how often a feature occurs at all,
    toxic text times the prior how often it does so in toxic documents."""
    in_toxic = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
    in_all = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS) + 1
    share = prior * (in_toxic / len(toxic)) / (in_all / len(unlabelled))
    return (in_toxic >= least_rows) & (share >= least_share)


class PositiveUnlabelled:
    """Linear classifier over word parts, trained without clean examples."""

    def __init__(self):
        self.bias, self.weights = -1.0, np.zeros(BUCKETS, np.float32)

    def raw(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.bias + self.weights[r].sum() for r in rows])

    def fit(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
            epochs: int = 30, batch: int = 256, rate: float = 0.1, decay: float = 1e-6,
            seed: int = 7) -> "PositiveUnlabelled":
        """Minimise the corrected risk under the sigmoid loss, which is the
        classifier's chance of being wrong."""
        used = telling_features(toxic, unlabelled, prior)
        toxic = [r[used[r]] for r in toxic]
        unlabelled = [r[used[r]] for r in unlabelled]
        rng, steps = np.random.default_rng(seed), max(1, len(unlabelled) // batch)
        seen, seen_bias = np.full(BUCKETS, 1e-4), 1e-4
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(unlabelled)), steps):
                pos = [toxic[i] for i in rng.integers(0, len(toxic), batch // 2)]
                unl = [unlabelled[i] for i in part]
                p, u = sigmoid(self.raw(pos)), sigmoid(self.raw(unl))
                slope_p, slope_u = prior * p * (1 - p) / len(pos), u * (1 - u) / len(unl)
                if u.mean() - prior * p.mean() >= 0:
                    slopes = np.concatenate([-2 * slope_p, slope_u])
                else:
                    slopes = np.concatenate([slope_p, -slope_u])
                index = np.concatenate(pos + unl)
                each = np.repeat(slopes, [len(r) for r in pos + unl])
                found, where = np.unique(index, return_inverse=True)
                grad = np.bincount(where, each, len(found)) + decay * self.weights[found]
                seen[found] += grad ** 2
                self.weights[found] -= rate * grad / np.sqrt(seen[found])
                seen_bias += slopes.sum() ** 2
                self.bias -= rate * float(slopes.sum()) / seen_bias ** 0.5
        return self


def train_toxicity(documents: DataFrame, labels: DataFrame, where: Column | None = None,
                   label: str = "toxic", toxic_rows: int = 3000,
                   unlabelled_rows: int = 6000) -> PositiveUnlabelled | None:
    """Fit the classifier on at most ``toxic_rows`` confirmed toxic documents
    that meet ``where`` and ``unlabelled_rows`` of all others, whose labels are
    not looked at. The share of toxic labels is the class prior. Without a
    toxic example there is no classifier."""
    allowed = F.lit(True) if where is None else where
    known = labels.where(allowed & F.col(label).isNotNull())
    prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if not prior:
        return None

    @F.pandas_udf("array<int>")
    def extract(texts):
        import pandas as pd
        parts = WordParts(BUCKETS)
        return pd.Series([features(t or "", parts) for t in texts])

    toxic = sample_ids(labels, label, toxic_rows, allowed & (F.col(label) == 1))
    others = sample_ids(documents.select("doc_id", F.lit(0).alias(label)), label,
                        unlabelled_rows, allowed)
    sample = training_rows(documents, toxic.unionAll(others), extract)
    rows = {k: [np.asarray(x, np.int32) for x in g] for k, g in sample.groupby("label")["x"]}
    if not rows.get(1) or not rows.get(0):
        return None
    return PositiveUnlabelled().fit(rows[1], rows[0], float(prior))


def with_toxicity_scores(df: DataFrame, model: PositiveUnlabelled | None,
                         text: str = "text") -> DataFrame:
    """``df`` with ``score`` (double, 0 to 1; higher is more toxic) of column ``text``.

    Only the text is looked at. A null text counts as empty; without a
    classifier every score is 0. Rows are kept as they are, repeats included; a
    column ``score`` of ``df`` is replaced.
    """
    def make():
        parts = WordParts(BUCKETS)

        def score(texts):
            if model is None:
                return [(0.0,)] * len(texts)
            return [(float(x),) for x in sigmoid(model.raw([features(t, parts) for t in texts]))]
        return score
    return with_fields(df, per_batch(make, "score double")(F.col(text)), ["score"])


def document_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0,
                      least: float = 0.5) -> DataFrame:
    """Toxicity score of every document and whether it reaches ``least``.
    Labels of documents in the held-out fold are not learnt from."""
    held_out = F.coalesce(in_fold(F.col("doc_id"), folds, fold), F.lit(False))
    model = train_toxicity(documents, labels, ~held_out)
    scored = with_toxicity_scores(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
