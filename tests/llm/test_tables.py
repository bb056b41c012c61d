"""Vector search, shards and mixtures on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlake.llm import mixing, sharding
from cellarlake.llm.vector_search import nearest_vectors


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(4).normal(0, 0.2, (300, 40)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (900, None), (901, [None] * 40), (902, [float("nan")] * 40),
           (903, [1.0]), (904, [])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(df, F.col("vec_id") % 30 == 0, k=7, query_rows=4, candidate_rows=60)
    whole = np.floor(64 * vectors).astype(int)
    want = []
    for q in range(0, 300, 30):
        scores = whole @ whole[q]
        best = [int(c) for c in np.lexsort((np.arange(300), -scores)) if c != q][:7]
        want += [(q, n, c, int(scores[c])) for n, c in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 == 0, F.lit("small"))
    text = F.repeat(F.lit("word "), (F.xxhash64("id") % 40 + 40).cast("int"))
    return spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"),
                                    source.alias("source"), F.lit(1).alias("shard"))


def test_shards_are_even_and_gapless(docs, odd):
    rows = sharding.assign_shards(docs).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    more = sharding.assign_shards(docs, shards=9).toPandas()
    both = rows.merge(more, on="doc_id")
    assert (both["shard_x"] != both["shard_y"]).mean() < 0.4
    assert sharding.assign_shards(odd).count() == 11
    assert sharding.assign_shards(odd.limit(0)).count() == 0


def test_ids_may_be_text(docs):
    named = docs.withColumn("doc_id", F.concat(F.lit("page/"), "doc_id"))
    rows = sharding.assign_shards(named).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert rows["doc_id"].nunique() == 3000 and sizes.max() < 1.02 * sizes.min()
    taken = mixing.document_mixture(named).toPandas()
    by_source = taken.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.01).all()


def test_mixture_meets_its_targets(docs):
    taken = mixing.document_mixture(docs).toPandas()
    by_source = taken.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert len(taken) == 3000 and len(by_source) == 3
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.01).all()
    assert (taken["taken"] <= 2 * taken["size"]).all()
    mixed = mixing.in_random_order(mixing.mix_sources(docs)).toPandas()
    words = mixed["text"].str.count("word").sum()
    assert words == taken["taken"].sum() and list(mixed.columns[:3]) == ["doc_id", "text", "source"]
    assert mixed["shard"].nunique() == 16
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread(spark):
    chance = (F.col("id") + 0.5) / 4000
    k = mixing.hypergeometric(F.lit(200), F.lit(60), F.lit(50), chance)
    mean, spread = spark.range(4000).select(k.alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert abs(mean - 15) < 0.02 and abs(spread - 50 * 0.3 * 0.7 * 150 / 199) < 0.1
