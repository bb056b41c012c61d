"""Hashed word features and structure statistics of texts for the classifiers,
and the bounded training samples that they are fitted on."""

from __future__ import annotations

import re
from collections import Counter
from math import log1p
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import Memo

_SYMBOLS = re.compile(r"[#*$%&|<>!~^_=+{}\\\[\]@/]")


def hashed(term: str, buckets: int) -> int:
    return crc32(term.encode("utf-8", "surrogatepass")) % buckets


def structure(text: str, words: list[str], counts: Counter) -> list[float]:
    """Shares between 0 and 1 that describe how a text is written: symbols,
    capitals, digits, repeated words, the most frequent word, words without
    letters, mean word length, full stops a word, and the text's length."""
    chars, n = max(len(text), 1), max(len(words), 1)
    return [
        len(_SYMBOLS.findall(text)) / chars,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isdigit, words)) / n,
        1 - len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(not any(map(str.isalpha, w)) for w in counts) / n,
        min(chars / n / 20, 1),
        min(text.count(".") * 5 / n, 1),
        min(log1p(n) / 12, 1),
    ]


def binned(values: list[float], bins: int) -> list[int]:
    """One feature number per value: its position among ``bins`` steps, which
    are finer near 0."""
    return [i * bins + min(int(v ** 0.5 * bins), bins - 1) for i, v in enumerate(values)]


class WordParts(Memo):
    """Hashed features of a word: itself and its beginnings of three to six
    letters, so that inflected forms share what they learn."""

    def __init__(self, buckets: int):
        def parts(word: str) -> tuple[int, ...]:
            bare = word.strip(".,;:!?*$%&#|\"'()[]<>-")
            return tuple({hashed(f"{len(bare[:k])}{bare[:k]}", buckets) for k in (3, 4, 5, 6, 99)
                          if len(bare) >= min(k, 3)})
        super().__init__(parts)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one hashed fold, kept out of training."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def sample_ids(labels: DataFrame, label: str, rows: int, where: Column) -> DataFrame:
    """At most ``rows`` labelled ids that meet ``where``, the first in hash
    order, so that reruns agree."""
    known = labels.where(where & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(rows)


def training_rows(documents: DataFrame, ids: DataFrame, features) -> pd.DataFrame:
    """``features(text)`` and the label of the documents in ``ids``, at the
    driver, in an order that does not depend on how the rows were stored. ``ids``
    is a sample of bounded length, so it is broadcast."""
    texts = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    rows = texts.select("label", F.xxhash64("doc_id", "text").alias("place"),
                        features(F.col("text")).alias("x")).toPandas()
    return rows.sort_values(["label", "place"], ignore_index=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
