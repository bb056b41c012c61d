"""Quality rules for whole documents.

Plain counts come first: too few words, or too many of them in repeated
passages, fail a document. What passes is read line by line by a linear-chain
conditional random field, which marks each line as content or boilerplate in
the light of its neighbours; a document is kept if enough of its words stand
in content.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import per_batch, with_fields, utf8_words
from .text_features import binned, sample_ids, structure, training_rows

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
BINS, STATISTICS = 8, 9
# Lines of a training text that the field is fitted on at a time.
PIECE_LINES = 200


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found more than once in the text."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered, until = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            covered += at + window - max(at, until)
            until = at + window
    return covered


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = Counter(line for line in raw.split(b"\n") if line.split())
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)),
            lines.total() - len(lines), repeated_words(words))


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (one row per line that has a word) and words per line."""
    rows, sizes = [], []
    for line in text.split("\n"):
        if size := len(utf8_words(line)):
            words = line.split()
            rows.append(binned(structure(line, words, Counter(words)), BINS))
            sizes.append(size)
    return np.array(rows, np.int16).reshape(-1, STATISTICS), np.array(sizes, np.int32)


def _marked_lines(text: str) -> np.ndarray:
    """The features of each line that has a word, a hash of the line, and that of
    the text's longest line, which its copies share."""
    features, sizes = line_features(text)
    marks = [crc32(b" ".join(words)) for line in text.split("\n") if (words := utf8_words(line))]
    marks = np.array(marks, np.uint32).view(np.int32)
    longest = marks[sizes.argmax()] if len(marks) else 0
    return np.column_stack([features, marks, np.full(len(marks), longest)])


class LineField:
    """Linear-chain conditional random field with two labels: boilerplate (0)
    and content (1)."""

    def __init__(self):
        self.state = np.zeros((STATISTICS * BINS, 2))
        self.step = np.zeros((2, 2))

    def fit(self, texts: list[np.ndarray], labels: list[np.ndarray], rounds: int = 60,
            rate: float = 0.3, decay: float = 1e-3) -> "LineField":
        """Maximise the likelihood of the labels of each text's lines. Texts are
        cut into pieces of bounded length, which advance together by one line."""
        pieces = [(t[i:i + PIECE_LINES], y[i:i + PIECE_LINES]) for t, y in zip(texts, labels)
                  for i in range(0, len(t), PIECE_LINES)]
        pieces.sort(key=lambda p: -len(p[0]))
        texts = [t for t, _ in pieces]
        lengths = np.array([len(t) for t in texts])
        alive = [int((lengths > t).sum()) for t in range(lengths[0])]
        weight = np.full(len(texts), 1 / lengths.sum())
        lines = [np.stack([texts[i][t] for i in range(n)]) for t, n in enumerate(alive)]
        gold = [np.array([pieces[i][1][t] for i in range(n)]) for t, n in enumerate(alive)]
        seen_state, seen_step = np.full(self.state.shape, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(rounds):
            local = [self.state[x].sum(1) for x in lines]
            forward = [local[0]]
            for t in range(1, len(lines)):
                ahead = np.logaddexp.reduce(
                    forward[-1][:alive[t], :, None] + self.step[None], axis=1)
                forward.append(ahead + local[t])
            grad_state, grad_step = decay * self.state / 100, decay * self.step / 100
            back = np.zeros((len(texts), 2))
            total = np.empty(len(texts))
            for t in range(len(lines) - 1, -1, -1):
                n = alive[t]
                ends = lengths[:n] == t + 1
                total[:n][ends] = np.logaddexp.reduce(forward[t][ends], axis=1)
                chance = np.exp(forward[t] + back[:n] - total[:n, None])
                chance[np.arange(n), gold[t]] -= 1
                chance *= weight[:n, None]
                for k in range(2):
                    grad_state[:, k] += np.bincount(
                        lines[t].ravel(), np.repeat(chance[:, k], STATISTICS), len(self.state))
                if t:
                    pair = (forward[t - 1][:n, :, None] + self.step[None]
                            + (local[t] + back[:n])[:, None, :] - total[:n, None, None])
                    both = np.exp(pair)
                    both[np.arange(n), gold[t - 1][:n], gold[t]] -= 1
                    grad_step += (both * weight[:n, None, None]).sum(0)
                    back[:n] = np.logaddexp.reduce(
                        self.step[None] + (local[t] + back[:n])[:, None, :], axis=2)
            seen_state += grad_state ** 2
            seen_step += grad_step ** 2
            self.state -= rate * grad_state / np.sqrt(seen_state)
            self.step -= rate * grad_step / np.sqrt(seen_step)
        return self

    def content(self, lines: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines (Viterbi)."""
        local = self.state[lines].sum(1).tolist()
        (aa, ab), (ba, bb) = self.step.tolist()
        a, b = local[0]
        came = []
        for x, y in local[1:]:
            came.append((a + aa < b + ba, a + ab <= b + bb))
            a, b = max(a + aa, b + ba) + x, max(a + ab, b + bb) + y
        labels = [b >= a]
        for options in reversed(came):
            labels.append(options[labels[-1]])
        return np.array(labels[::-1])


def train_line_field(documents: DataFrame, labels: DataFrame, where: Column | None = None,
                     label: str = "quality", rows: int = 2000, common: int = 5) -> LineField | None:
    """Fit the field on at most ``rows`` labelled documents that meet ``where``.

    Lines of bad documents are boilerplate, and so are lines of good ones that
    stand in ``common`` or more of them that are no copies of one another; other
    lines of good documents are content. Without labels of both kinds there is no
    field.
    """
    @F.pandas_udf("array<int>")
    def extract(texts):
        import pandas as pd
        return pd.Series([_marked_lines(t or "").ravel() for t in texts])

    ids = sample_ids(labels, label, rows, F.lit(True) if where is None else where)
    sample = training_rows(documents, ids, extract)
    sample = sample[sample["x"].map(len) > 0] if len(sample) else sample
    if len(sample) == 0 or sample["label"].nunique() < 2:
        return None
    marked = [np.asarray(x, np.int32).reshape(-1, STATISTICS + 2) for x in sample["x"]]
    places = np.unique(np.concatenate([m[:, STATISTICS:] for m in marked]), axis=0)
    lines, found = np.unique(places[:, 0], return_counts=True)
    frequent = lines[found >= common]
    return LineField().fit(
        [m[:, :STATISTICS] for m in marked],
        [good * ~np.isin(m[:, STATISTICS], frequent) for good, m in zip(sample["label"], marked)])


def with_quality_rules(df: DataFrame, field: LineField | None, text: str = "text",
                       least_words: int = 20, most_repeated: int = 30,
                       least_content: float = 0.5) -> DataFrame:
    """``df`` with the counts of column ``text`` and the verdict on it.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``content_share`` (double: share of words in
    lines marked as content), ``base_failed`` (fewer than ``least_words``
    words, or over ``most_repeated`` percent of them repeated) and ``kept``
    (passed, with a content share of ``least_content`` or more). Null and empty
    texts have zero counts and fail. Without a field every line is content.
    Rows are kept as they are, repeats included; columns of these names in
    ``df`` are replaced.
    """
    def make():
        def judge(value: str) -> tuple:
            counts = base_counts(value)
            failed = counts[0] < least_words or 100 * counts[4] > most_repeated * counts[0]
            share = 1.0 if counts[0] else 0.0
            if field is not None and counts[0]:
                lines, sizes = line_features(value)
                share = float(sizes[field.content(lines)].sum() / sizes.sum())
            return *counts, share, failed, not failed and share >= least_content
        return lambda texts: list(map(judge, texts))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "content_share", "base_failed", "kept"]
    types = ["long"] * 5 + ["double", "boolean", "boolean"]
    judged = per_batch(make, ", ".join(map(" ".join, zip(names, types))))
    return with_fields(df, judged(F.col(text)), names)


def document_quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every document."""
    field = train_line_field(documents, labels)
    return with_quality_rules(documents.select("doc_id", "text"), field).drop("text")
