"""Token counts of whole texts, without encoding most of their words.

Which strings of a tokenizer's vocabulary encode alone as one token is proved
once, by encoding each of them. When a text is counted, a pre-token among
these strings counts as one token at once; only the others go through the
tokenizer's merges. Texts are cut at white space first, which no token of
such a tokenizer spans, so that each distinct word is looked at once per task.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .columns import Memo, per_batch, with_fields

# White space that separates words; other kinds stay in the word, where the
# tokenizer's own rules handle them.
_GAPS = re.compile(r"[ \t\n\r]+")


def whole_tokens(tokenizer: Tokenizer, suffix: str) -> frozenset[str]:
    """The pre-tokens that the tokenizer's merges turn into a single token."""
    ends = (t.removesuffix(suffix) for t in tokenizer.get_vocab(with_added_tokens=False)
            if t.endswith(suffix))
    return frozenset(t for t in ends if t and len(tokenizer.model.tokenize(t)) == 1)


def split_pattern(tokenizer: Tokenizer) -> regex.Pattern:
    """The tokenizer's own pattern for cutting a text into pre-tokens."""
    steps = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
    return regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))


class WordCounter:
    """Counts the tokens of one word without white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.split = split_pattern(self.tokenizer).findall
        self.whole = whole_tokens(self.tokenizer, self.tokenizer.model.end_of_word_suffix or "")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merged = Memo(lambda part: len(self.tokenizer.model.tokenize(part)))

    def __call__(self, word: str) -> int:
        if not word:
            return 0
        if any(s in word for s in self.special):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if word.isascii() and word.isprintable():
            # Lower case is all that the normalizer changes here, and the
            # byte-level alphabet writes these characters as they are.
            parts = self.split(word.lower())
        else:
            normal = self.tokenizer.normalizer.normalize_str(word)
            parts = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return sum(1 if p in self.whole else self.merged[p] for p in parts)


@lru_cache(maxsize=2)
def _counts(path: str) -> Memo:
    return Memo(WordCounter(path))


def with_token_counts(df: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens`` (long), the number of tokens of column ``text``.

    The count equals that of the tokenizer's library without added begin and
    end tokens; special strings inside a text count as the library's default
    has it. ``tokenizer_path`` names a file of the ``tokenizers`` library that
    every executor can read, of a kind that drops white space and marks word
    ends. A null or empty text has 0 tokens. Rows are kept as they are,
    repeats included; a column ``n_tokens`` of ``df`` is replaced.
    """
    def make():
        counts = _counts(tokenizer_path)
        return lambda texts: [(sum(map(counts.__getitem__, _GAPS.split(t))),) for t in texts]
    return with_fields(df, per_batch(make, "n_tokens long")(F.col(text)), ["n_tokens"])


def document_token_counts(documents: DataFrame, tokenizer_path: str,
                          limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a
    context of ``limit`` tokens."""
    counted = with_token_counts(documents.select("doc_id", "text"), tokenizer_path)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
