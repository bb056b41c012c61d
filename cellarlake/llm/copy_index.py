"""An index of the texts of a corpus, for finding exact copies.

Texts are known by their SHA-256 digests. The index is cut into parts by
digest. Each part is a cuckoo filter whose entries also name a stored digest: a
short mark in one of two buckets says whether a text may be there, and only if
it matches is the whole digest compared. Copies can be added and removed at any
time. A part that overflows gets twice the buckets and is filled again from its
stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

INDEX = "part long, marks binary, entries binary, digests binary, copies binary"
CHANGES = "part long, digest binary, copies long"
DIGEST_BYTES, BUCKET_SLOTS, MOST_MOVES = 32, 4, 500


class CuckooIndex:
    """The live digests of one part, with the copies of each."""

    def __init__(self, buckets: int = 64):
        self.digests: list[bytes] = []
        self.copies = array("q")
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks = array("H", bytes(2 * BUCKET_SLOTS * buckets))  # 0: free
        self.entries = array("I", bytes(4 * BUCKET_SLOTS * buckets))

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.buckets - 1)

    def _mark_and_bucket(self, digest: bytes) -> tuple[int, int]:
        return (int.from_bytes(digest[:2]) or 1,
                int.from_bytes(digest[2:8]) & self.buckets - 1)

    def _slot(self, digest: bytes) -> int | None:
        """Where a live digest stands. Marks that match are verified."""
        mark, bucket = self._mark_and_bucket(digest)
        for place in (bucket, self._other(bucket, mark)):
            for slot in range(place * BUCKET_SLOTS, (place + 1) * BUCKET_SLOTS):
                if self.marks[slot] == mark and self.digests[self.entries[slot]] == digest:
                    return slot
        return None

    def _place(self, entry: int) -> bool:
        """Put an entry into one of its buckets, moving others if both are full."""
        mark, bucket = self._mark_and_bucket(self.digests[entry])
        for move in range(MOST_MOVES):
            for place in (bucket, self._other(bucket, mark)):
                for slot in range(place * BUCKET_SLOTS, (place + 1) * BUCKET_SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.entries[slot] = mark, entry
                        return True
            slot = bucket * BUCKET_SLOTS + (entry + move) % BUCKET_SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, mark)
        return False

    def _resize(self, buckets: int) -> None:
        live = [(d, n) for d, n in zip(self.digests, self.copies) if n > 0]
        self.digests, self.copies = [d for d, _ in live], array("q", [n for _, n in live])
        while True:
            self._clear(buckets)
            if all(map(self._place, range(len(self.digests)))):
                return
            buckets *= 2

    def add(self, digest: bytes, copies: int = 1) -> None:
        slot = self._slot(digest)
        if slot is not None:
            self.copies[self.entries[slot]] += copies
            return
        self.digests.append(digest)
        self.copies.append(copies)
        if not self._place(len(self.digests) - 1):
            self._resize(2 * self.buckets)

    def remove(self, digest: bytes, copies: int = 1) -> None:
        """Take copies away; a text without any left is no longer there."""
        slot = self._slot(digest)
        if slot is None:
            return
        entry = self.entries[slot]
        self.copies[entry] = max(0, self.copies[entry] - copies)
        if not self.copies[entry]:
            self.marks[slot] = 0

    def __contains__(self, digest: bytes) -> bool:
        return self._slot(digest) is not None

    def stored(self) -> tuple[bytes, bytes, bytes, bytes]:
        if 0 in self.copies:  # removed texts leave their digests behind until now
            self._resize(self.buckets)
        return (self.marks.tobytes(), self.entries.tobytes(), b"".join(self.digests),
                self.copies.tobytes())

    @classmethod
    def restored(cls, marks: bytes, entries: bytes, digests: bytes, copies: bytes) -> CuckooIndex:
        index = cls(len(marks) // (2 * BUCKET_SLOTS))
        index.marks, index.entries = array("H", marks), array("I", entries)
        index.digests = [digests[i:i + DIGEST_BYTES] for i in range(0, len(digests), DIGEST_BYTES)]
        index.copies = array("q", copies)
        return index


def _changes(digests: DataFrame, parts: int, sign: int) -> DataFrame:
    """Copies to add or remove by digest. Repeats within a batch of rows are added
    up first, so a text with very many copies sends few rows."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield (batch.groupby(["part", "digest"], sort=False).size() * sign) \
                .reset_index(name="copies")
    part = F.pmod(F.xxhash64("digest"), F.lit(parts))
    return digests.select(part.alias("part"), "digest").mapInPandas(add_up, CHANGES)


def changed_index(index: DataFrame | None, parts: int, added: DataFrame | None = None,
                  removed: DataFrame | None = None) -> DataFrame:
    """The index after texts came and went, one row per part.

    ``added`` and ``removed`` have a column ``digest`` (the SHA-256 in binary, one
    row per copy). ``index`` is an earlier result with as many ``parts``, or
    None. Removing a text that is not there changes nothing; within one call,
    texts are added before others are removed.
    """
    frames = [_changes(df, parts, sign) for df, sign in ((added, 1), (removed, -1))
              if df is not None]
    changes = frames[0] if len(frames) == 1 else frames[0].unionAll(frames[1])
    if index is None:
        index = changes.sparkSession.createDataFrame([], INDEX)

    def apply(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        live = CuckooIndex.restored(*old.iloc[0, 1:]) if len(old) else CuckooIndex()
        for digest, copies in zip(new["digest"], new["copies"]):
            if copies > 0:
                live.add(digest, copies)
        for digest, copies in zip(new["digest"], new["copies"]):
            if copies < 0:
                live.remove(digest, -copies)
        part = (old if len(old) else new)["part"].iloc[0]
        return pd.DataFrame([(part, *live.stored())], columns=[c.split()[0] for c in INDEX.split(", ")])
    return index.groupBy("part").cogroup(changes.groupBy("part")).applyInPandas(apply, INDEX)


def _largest_ids(rows: DataFrame) -> DataFrame:
    """The largest doc_id by digest within each batch of rows."""
    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max")])
            yield from found.rename_columns({"doc_id_max": "doc_id"}).select(names).to_batches()
    names = ["digest", "doc_id"]
    return rows.select(names).mapInArrow(largest, rows.select(names).schema)


def live_texts(index: DataFrame, least_copies: int = 1) -> DataFrame:
    """(digest, copies) of the texts with at least so many copies."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                live = CuckooIndex.restored(*row)
                found = [(d, n) for d, n in zip(live.digests, live.copies) if n >= least_copies]
                yield pd.DataFrame(found, columns=["digest", "copies"])
    return index.drop("part").mapInPandas(unpack, "digest binary, copies long")


def exact_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 part_texts: int = 100_000) -> DataFrame:
    """Which rows hold equal texts, and which of them stays.

    Returns one row per row of ``df``: doc_id; keep_id, the largest doc_id among
    the rows with the same text; group_size, how many they are; ``kept``, whether
    this row stays; and text_sha256. Texts are equal if their characters are; a
    null text is an empty one. Of rows that repeat both text and id, each is
    counted and all have the same result; a null id is kept only if the text has
    no other. The index has a part for about every ``part_texts`` rows.
    """
    checkpoint_dir(df.sparkSession)
    sha = F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)
    rows = df.select(F.col(doc_id).alias("doc_id"), F.unhex(sha).alias("digest")).checkpoint()
    index = changed_index(None, rows.count() // part_texts + 1, rows)
    repeated = live_texts(index, 2)
    # Only rows of repeated texts are looked through for the largest id.
    last = _largest_ids(rows).join(repeated, "digest").groupBy("digest").agg(
        F.max("doc_id").alias("last"), F.max("copies").alias("copies"))
    keep = F.coalesce("last", "doc_id")
    return rows.join(last, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long")
        .alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
