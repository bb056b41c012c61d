"""How each source's words differ from those of other sources in its language.

Words are carried as 64-bit digests; their texts stay where they were written.
The least and the greatest text of each frequent digest tell whether two words
share it; such words are told apart by their texts from then on. Otherwise a
text is looked up only for the words in the answer.

A word's share of its source is compared in whole billionths, with two
occurrences added to every word, so that all results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
# Lower case for A-Z, a blank for every byte that is in no word.
AS_WORDS = bytes(b if b in LETTERS else 32 for b in range(256)).lower()
PARTS = ("lang string, digest bigint, word string, "
         "sources array<struct<source string, n bigint, docs bigint>>")


def words_of(text: str) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(AS_WORDS).split()


def _rows_of_words(lang: str, counts: dict, digest_bits: int) -> pa.RecordBatch:
    """One row per word from the counters (occurrences, documents) by source."""
    words = list(set().union(*(total for total, _ in counts.values())))
    places = {word: i for i, word in enumerate(words)}
    at = np.fromiter((places[w] for total, _ in counts.values() for w in total), np.int64)
    source = np.repeat(np.arange(len(counts)), [len(total) for total, _ in counts.values()])
    n = np.fromiter((n for total, _ in counts.values() for n in total.values()), np.int64)
    docs = np.fromiter((d[w] for total, d in counts.values() for w in total), np.int64)
    order = np.argsort(at, kind="stable")
    ends = np.searchsorted(at[order], np.arange(len(words) + 1)).astype(np.int32)
    each = pa.StructArray.from_arrays(
        [pa.array(counts, pa.string()).take(pa.array(source[order])), pa.array(n[order]),
         pa.array(docs[order])], ["source", "n", "docs"])
    digests = np.fromiter((xxhash.xxh64_intdigest(w) >> (64 - digest_bits) for w in words),
                          np.uint64)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang), len(words)), pa.array(digests.view(np.int64)),
         pa.array(words, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(ends, each)],
        ["lang", "digest", "word", "sources"])


def word_parts(documents: DataFrame, digest_bits: int = 64, most: int = 500_000) -> DataFrame:
    """Occurrences and documents of each word by language and source, added up
    within each task as far as about ``most`` words at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(lambda: defaultdict(lambda: (Counter(), Counter()))), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                total, docs = found[lang][source]
                size -= len(total)
                total.update(words)
                docs.update(set(words))
                size += len(total)
                if size >= most:
                    yield from (_rows_of_words(*f, digest_bits) for f in found.items())
                    found.clear()
                    size = 0
        yield from (_rows_of_words(*f, digest_bits) for f in found.items())
    return documents.select("lang", "source", "text").mapInArrow(count, PARTS)


def _frequent(parts: DataFrame, least_docs: int) -> DataFrame:
    """(lang, digest, other, sources) of words in enough documents. The parts of
    a word meet once; nothing is shuffled between the two sums."""
    word = ["lang", "digest", "other"]
    return (parts.repartition("lang", "digest").select(*word, F.inline("sources"))
            .groupBy(*word, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy(*word).agg(
                F.sum("docs").alias("docs"),
                F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("sources"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def frequent_words(parts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The words in at least ``least_docs`` documents of their language, with
    their occurrences by source, and the text of each digest.

    ``other`` is the text of a word that shares its digest with another one, and
    else null: only such words are counted by their texts.
    """
    nothing = F.lit(None).cast("string")
    words = _written(_frequent(parts.select("lang", "digest", nothing.alias("other"), "sources"),
                               least_docs))
    texts = _written(
        parts.select("digest", "word").join(words.select("digest"), "digest", "left_semi")
        .groupBy("digest").agg(F.min("word").alias("word"), F.max("word").alias("last")))
    # Of four billion words, about one pair shares its 64 bits: this stays small.
    shared = F.broadcast(texts.where("word != last").select("digest"))
    apart = _written(_frequent(
        parts.join(shared, "digest", "left_semi")
        .select("lang", "digest", F.col("word").alias("other"), "sources"), least_docs))
    return words.join(shared, "digest", "left_anti").select(apart.columns).unionAll(apart), texts


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, which lost executors don't take
    along."""
    place = new_run_dir(df.sparkSession, "words")
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def _share(n: Column, total: Column, words: Column) -> Column:
    """A word's share in billionths, from 1, with two occurrences added."""
    part = F.lit(1_000_000_000).cast("decimal(10,0)") * (n.cast("decimal(25,0)") + 2)
    whole = total.cast("decimal(30,0)") + 2 * words
    return F.lit(1) + F.call_function("div", part, whole)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _source_distances(words: DataFrame) -> DataFrame:
    """Distance of every two sources of a language, summed over its words.

    ``words`` has one row per word: ``lang`` and ``shares``, the word's share in
    each of the language's sources. A task keeps one square of sums per
    language, as large as that language's part of the answer.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, shares in batch.groupby("lang")["shares"]:
                p = np.stack(shares.to_list()).astype(np.int64).T
                square = sums.setdefault(lang, np.zeros((len(p), len(p)), np.int64))
                for i, row in enumerate(p):
                    square[i] += ((p - row) ** 2 // (p + row)).sum(axis=1)
        for lang, square in sums.items():
            at, other = np.indices(square.shape).reshape(2, -1)
            yield pd.DataFrame({"lang": lang, "at": at, "other": other, "value": square.ravel()})
    found = words.mapInPandas(add_up, "lang string, at int, other int, value bigint")
    return found.groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))


def source_divergence(df: DataFrame, least_docs: int = 10, top: int = 10,
                      digest_bits: int = 64) -> DataFrame:
    """Distances between sources, and the words that set each source apart.

    For every language and source: rows of part ``pair`` give the distance to
    each other source of the language, greatest first; rows of part ``term`` the
    ``top`` words that are more frequent there than in the language as a whole,
    by how far. Only words in at least ``least_docs`` documents of the language
    count. Equal values rank by item.

    Returns (lang, source, part, item, value, rank). A null text, language or
    source is an empty one; a source without words keeps its pairs, and a table
    without rows has none. Repeated rows count as documents of their own. Other
    columns are not looked at.
    """
    documents = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                            for c in ("lang", "source", "text")])
    counts, texts = frequent_words(_written(word_parts(documents, digest_bits)), least_docs)
    word = ["lang", "digest", "other"]

    # One row per language: its sources in order, their words and its own.
    size = counts.select("lang", F.explode("sources").alias("source", "n")) \
        .groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = counts.groupBy("lang").agg(F.count("*").alias("words"))
    langs = _written(
        documents.select("lang", "source").distinct().join(size, ["lang", "source"], "left")
        .groupBy("lang").agg(
            F.array_sort(F.collect_list(F.struct(
                "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("all"),
            F.coalesce(F.sum("total"), F.lit(0)).alias("lang_total"))
        .join(vocabulary, "lang", "left").fillna(0, ["words"]))

    seen = F.transform("all", lambda s: F.coalesce(
        F.try_element_at("sources", s["source"]), F.lit(0)))
    shares = F.zip_with("all", "seen", lambda s, n: _share(n, s["total"], F.col("words")))
    lang_n = F.aggregate("seen", F.lit(0).cast("long"), lambda a, n: a + n)
    words = counts.join(langs, "lang").withColumn("seen", seen).select(
        *word, "seen", shares.alias("shares"),
        _share(lang_n, F.col("lang_total"), F.col("words")).alias("lang_share"))

    names = langs.select("lang", F.posexplode("all.source").alias("at", "source"))
    others = langs.select("lang", F.posexplode("all.source").alias("other", "item"))
    pairs = (names.join(others, "lang").where("at != other")
             .join(_source_distances(words.select("lang", "shares")), ["lang", "at", "other"],
                   "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).cast("long").alias("value")))

    each = F.arrays_zip("seen", "shares")
    telling = (words.select(*word, "lang_share", F.posexplode(each).alias("at", "its"))
               .where((F.col("its.seen") > 0) & (F.col("its.shares") > F.col("lang_share")))
               .select(*word, "at", _distance(F.col("its.shares"), F.col("lang_share"))
                       .alias("value")))
    # Words that tie with the last place stay until their texts are known.
    best = telling.withColumn("place", F.rank().over(
        Window.partitionBy("lang", "at").orderBy(F.desc("value")))) \
        .where(F.col("place") <= top).join(names, ["lang", "at"])
    terms = best.join(texts, "digest").select(
        "lang", "source", F.lit("term").alias("part"),
        F.coalesce("other", "word").alias("item"), F.col("value").cast("long").alias("value"))

    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
