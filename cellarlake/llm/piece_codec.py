"""SentencePiece encoding and decoding with a forward pass per shared prefix.

A text is cut into marked words (a word with the space before it). The
distinct new words of a batch are sorted, which is the order in which a
depth-first walk of their trie meets them, so the forward states of a common
prefix are computed once and kept on a stack.

The forward state of a prefix is the last piece of its best segmentation, and
a step is allowed when the piece before it and the new piece would stay apart
if merged by the model's own priorities. For a model of the byte-pair kind
exactly one such path exists and it is the segmentation that the SentencePiece
library gives; the path of highest summed score, as used by unigram models,
would be another one.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .columns import per_batch, with_fields

SPACE = "▁"
_MARKED_WORDS = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# The same, cut between letters and other characters as well.
_MARKED_RUNS = regex.compile(rf"{SPACE}*(?:\p{{L}}+|[^\p{{L}}{SPACE}]+)|{SPACE}+")


class PieceModel:
    """Pieces of a byte-pair SentencePiece model and the rules they merge by."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.score, self.id, self.of_byte, self.shown = {}, {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte = int(piece.strip("<>"), 16)
                self.of_byte[byte] = i
                # Decoded as in Python's surrogateescape, so that bytes join up.
                piece = bytes([byte]).decode("utf-8", "surrogateescape")
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                piece = ""
            else:
                self.score[piece], self.id[piece] = model.get_score(i), i
            self.shown.append(piece.replace(SPACE, " "))
        # Longest piece by its last two characters, the bound of a look back.
        self.reach: dict[str, int] = {}
        for piece in self.id:
            self.reach[piece[-2:]] = max(self.reach.get(piece[-2:], 1), len(piece))
        # Where no piece holds both letters and others, merges never cross.
        self.words = (_MARKED_RUNS if all(_MARKED_RUNS.fullmatch(p) for p in self.id)
                      else _MARKED_WORDS)
        self.most_spaces = max((len(p) for p in self.id if not p.strip(SPACE)), default=1)
        # By piece, those known to stay apart from it when they follow, or not.
        self.follow: dict[str, dict[str, bool]] = defaultdict(dict)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours of a short text: the best piece first, the
        leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            score, left = max((self.score.get(a + b, float("-inf")), -i)
                              for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == float("-inf"):
                break
            parts[-left:2 - left] = ["".join(parts[-left:2 - left])]
        return parts

    def stays_apart(self, before: str, piece: str) -> bool:
        """Whether two neighbouring pieces are what merging their text gives."""
        apart = self.merge(before + piece) == [p for p in (before, piece) if p]
        self.follow[before][piece] = apart
        return apart

    def spaces(self, count: int) -> list[str]:
        """Pieces of a run of spaces. They all have the same score, so the run
        fills up from the left with the longest one."""
        full = max(0, count // self.most_spaces - 1)
        rest = self.merge(SPACE * (count - full * self.most_spaces))
        return [SPACE * self.most_spaces] * full + rest

    def pieces(self, words: set[str]) -> dict[str, list[str]]:
        """Pieces of each distinct marked word."""
        found, last, before = {}, [""], ""
        for word in sorted(words):
            body = word.lstrip(SPACE)
            marked = word[max(0, len(word) - len(body) - 1):] if body else ""
            common = 0
            for a, b in zip(marked, before):
                if a != b:
                    break
                common += 1
            del last[common + 1:]
            self._extend(last, marked)
            before = marked
            parts, end = [], len(marked)
            while end:
                parts.append(last[end])
                end -= len(last[end])
            parts.reverse()
            extra = len(word) - len(marked)
            if extra:
                if parts and parts[0] == SPACE:
                    parts, extra = parts[1:], extra + 1
                parts = self.spaces(extra) + parts
            found[word] = parts
        return found

    def _extend(self, last: list[str], word: str) -> None:
        """Add the last pieces of the word's prefixes that ``last`` lacks."""
        known, reach, follow = self.id, self.reach, self.follow
        for end in range(len(last), len(word) + 1):
            for start in range(max(0, end - reach.get(word[end - 2:end], 1)), end - 1):
                piece = word[start:end]
                if piece in known:
                    apart = follow[last[start]].get(piece)
                    if apart or (apart is None and self.stays_apart(last[start], piece)):
                        break
            else:
                piece = word[end - 1]
            last.append(piece)

    def ids(self, pieces: list[str]) -> bytes:
        """Ids as 32-bit integers; a character without a piece has its bytes'."""
        out = array("i")
        for piece in pieces:
            if piece in self.id:
                out.append(self.id[piece])
            else:
                out.extend(self.of_byte[b] for b in piece.encode("utf-8", "replace"))
        return out.tobytes()


@lru_cache(maxsize=2)
def _model(path: str) -> tuple[PieceModel, dict[str, bytes]]:
    return PieceModel(path), {}


def encode_texts(path: str, texts: list[str], most_known: int = 300_000) -> list[np.ndarray]:
    """Piece ids of each text. Up to ``most_known`` words are remembered from
    one batch to the next."""
    model, known = _model(path)
    words = [model.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    distinct = set().union(*words)
    ids = {w: known[w] for w in distinct if w in known}
    new = {w: model.ids(p) for w, p in model.pieces(distinct - ids.keys()).items()}
    if len(known) < most_known:
        known.update((w, i) for w, i in new.items() if len(w) <= 100)
    ids |= new
    return [np.frombuffer(b"".join(map(ids.__getitem__, ws)), dtype=np.int32) for ws in words]


def decode_ids(path: str, ids: np.ndarray) -> str:
    """The text that piece ids stand for."""
    model, _ = _model(path)
    text = "".join(map(model.shown.__getitem__, ids))
    if not text.isascii():
        text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def with_piece_ids(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``piece_ids`` (array of int) of column ``text``, and their
    number ``n_pieces`` (long).

    The ids are those of the SentencePiece library without begin and end
    marks. ``model_path`` names a byte-pair model with byte fallback that every
    executor can read. Null and empty texts have no pieces. Rows are kept as
    they are, repeats included; columns of these names in ``df`` are replaced.
    """
    def make():
        return lambda texts: [(i, len(i)) for i in encode_texts(model_path, texts)]
    encoded = per_batch(make, "piece_ids array<int>, n_pieces long")
    return with_fields(df, encoded(F.col(text)), ["piece_ids", "n_pieces"])


def with_decoded_text(df: DataFrame, model_path: str, ids: str = "piece_ids") -> DataFrame:
    """``df`` with ``decoded`` (string), the text of the pieces in column
    ``ids``; null or no ids give the empty text. A column ``decoded`` of ``df``
    is replaced."""
    def make():
        return lambda rows: [(decode_ids(model_path, i),) for i in rows]
    return with_fields(df, per_batch(make, "decoded string")(F.col(ids)), ["decoded"])


def document_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them. Both
    directions run in one pass, so that one copy of the model is in memory."""
    def make():
        return lambda texts: [(i, len(i), decode_ids(model_path, i))
                              for i in encode_texts(model_path, texts)]
    both = per_batch(make, "piece_ids array<int>, n_pieces long, decoded string")
    return with_fields(documents.select("doc_id", "text"), both(F.col("text")),
                       ["piece_ids", "n_pieces", "decoded"]).drop("text")
