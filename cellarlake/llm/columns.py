"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_batch(make: Callable[[], Callable[[list[str]], list[tuple]]], returns: str):
    """A column function that gives a struct of type ``returns`` per text.

    ``make`` runs once per task and returns the function that turns a list of
    texts into one tuple each. Null texts arrive as empty ones, a few at a time,
    so that what is made from their words never fills the memory.
    """
    names = [field.split()[0] for field in returns.split(", ")]

    @F.pandas_udf(returns)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = make()
        for texts in batches:
            for part in _few(texts):
                yield pd.DataFrame(score(part), columns=names)
    return run


def _few(texts: pd.Series, most: int = 1_000_000) -> Iterator[list]:
    """Lists of texts with about ``most`` characters together."""
    part, size = [], 0
    for text in texts:
        part.append("" if text is None else text)
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def with_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields of a struct column as columns ``names``. A
    column of ``df`` that already has one of the names is replaced."""
    taken = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    out = df.select(*kept, result.alias("__result"))
    return out.select(*[F.col(f"`{c}`") for c in out.columns[:-1]],
                      *[F.col(f"__result.{n}").alias(n) for n in names])


class Memo(dict):
    """Remembers ``compute(word)`` for the first ``most`` words, frequent ones
    among them, unless they are over ``longest`` characters. Others are
    computed each time, so its memory is bounded."""

    def __init__(self, compute: Callable, most: int = 400_000, longest: int = 100):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) < self.most and len(word) <= self.longest:
            self[word] = value
        return value


def utf8_words(text: str) -> list[bytes]:
    """The runs of characters other than space and U+0009 to U+000D, as UTF-8.
    ``bytes.split`` separates at exactly these six characters."""
    return text.encode("utf-8", "surrogatepass").split()
