"""Near copies by 64-bit SimHash fingerprints, found with the Golay code.

The 23-bit Golay code is perfect: every 23-bit word lies within three bits of
exactly one codeword. A fingerprint is cut into three segments. Of two
fingerprints that differ in at most two bits, at least one segment is the
same, and the next segment's two versions have a word between them that is at
most one bit from either. So the keys of a fingerprint are, for each segment,
its value with the codewords nearest to the next segment and to its one-bit
neighbours: one or a few indices each.

Fingerprints that share a key with another one are verified. Two of them
differ in at most two bits exactly if they share a one-bit neighbour (or are
one), and at most 65 fingerprints share one. They are linked to the smallest
of them, so a large group of near copies never turns into all its pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_dir
from .columns import utf8_words

GOLAY_POLYNOMIAL, WORD_BITS, CHECK_BITS = 0b110001110101, 23, 11
# First bit and width of the three segments.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]


def simhash(text: str, shingle: int = 3) -> int:
    """Fingerprint of the lower-cased (A-Z) text's word shingles: a bit is set
    if it is in over half of their hashes. Without words it is zero."""
    words = [w.lower() for w in utf8_words(text)]
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digests = b"".join(xxhash.xxh64_digest(b" ".join(run), 42) for run in runs)
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's polynomial; codewords have 0."""
    words = words.copy()
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << (bit - CHECK_BITS), 0)
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The error of up to three bits behind each of the 2,048 remainders."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4)
                       for bits in combinations(range(WORD_BITS), n)], np.int64)
    table = np.empty(1 << CHECK_BITS, np.int64)
    table[_remainder(errors)] = errors
    return table


def codeword_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Indices of the codewords nearest to each word of ``width`` bits and to
    its one-bit neighbours, one row a word, repeats included."""
    flips = np.array([0] + [1 << b for b in range(width)], np.int64)
    near = words[:, None] ^ flips
    return (near ^ _errors()[_remainder(near)]) >> CHECK_BITS


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; any two within two bits share one."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    parts = [(bits >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
             for start, width in SEGMENTS]
    keys = []
    for i, same in enumerate(parts):
        near = (i + 1) % len(parts)
        index = codeword_indices(parts[near], SEGMENTS[near][1])
        keys.append((i << 34 | same << 12)[:, None] | index)
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (one column ``fingerprint``, bigint)
    that connect all those within two bits of one another."""
    @F.pandas_udf("array<bigint>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series(golay_keys(values.to_numpy()))

    keys = fingerprints.select("fingerprint", F.explode(keys_of("fingerprint")).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    candidates = keys.join(shared, "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"),
                    *[F.shiftleft(F.lit(1).cast("bigint"), b) for b in range(64)])
    between = candidates.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
    groups = between.groupBy("between").agg(F.collect_set("fingerprint").alias("near"))
    return groups.where(F.size("near") > 1).select(
        F.explode("near").alias("fingerprint"), F.array_min("near").alias("linked"))


def near_copy_groups(df: DataFrame, shingle: int = 3, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Fingerprint and group of every row: (doc_id, fingerprint, component_id).

    Fingerprints link at two or fewer differing bits; ``component_id`` is the
    smallest id reachable over links. ``fingerprint`` has 16 hexadecimal
    digits. Null and empty texts have fingerprint zero and link like any other.
    Rows are kept, repeats included; null ids are no group's smallest, so a
    group of none but these has a null ``component_id``.
    """
    checkpoint_dir(df.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", shingle) for t in texts], dtype="int64")

    rows = df.select(F.col(doc_id).alias("doc_id"),
                     fingerprint(F.col(text)).alias("fingerprint")).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(distinct.select("fingerprint")))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    first = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = member.join(first, "component").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(df: DataFrame, shingle: int = 3, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``df`` with one row of each group of near copies, that of the smallest id.

    Of rows that repeat both id and text one stays; different texts may share an
    id. Rows without an id come behind all others. All columns are kept.
    """
    numbered = df.withColumn("__row", F.struct(
        F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("text")))
    groups = near_copy_groups(numbered, shingle, "__row", text)
    first = groups.select(F.col("component_id").alias("__row")).distinct()
    return numbered.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
