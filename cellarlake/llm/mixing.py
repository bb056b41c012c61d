"""Mixing sources to target weights.

A source's documents are spread over blocks by hash. How many blocks each
source gives to the mix is fixed first, so that its words come as near to its
target as whole blocks allow; a source with a target above its size gives all
its blocks once and some of them again. A tree then splits these quotas among
the output shards: each node divides its blocks in two halves whose make-up by
source follows the multivariate hypergeometric distribution, as if all blocks
had been shuffled together. Every shard draws its quota from the source's
permuted blocks, no two the same draw, and orders its rows by a random key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

BLOCKS = 1024  # blocks a source is cut into
WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _log_factorial(n: Column) -> Column:
    """Ramanujan's approximation, right to a few parts in 10,000 at 0 and far
    better above."""
    n = n.cast("double")
    return (n * F.log(F.greatest(n, F.lit(1.0))) - n
            + F.log(n * (1 + 4 * n * (1 + 2 * n)) + 1 / 30) / 6 + 0.5723649429247001)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` blocks are in a random draw of
    ``drawn``: the value at which the distribution reaches ``chance``. Values
    over ten standard deviations from the mean have no weight."""
    share = marked / F.greatest(total, F.lit(1))
    mean = drawn * share
    reach = 10 * F.sqrt(mean * (1 - share)) + 10
    low = F.greatest(F.lit(0), drawn - (total - marked), F.ceil(mean - reach)).cast("int")
    high = F.least(marked, drawn, F.floor(mean + reach)).cast("int")

    def weight(k: Column) -> Column:
        return -(_log_factorial(k) + _log_factorial(marked - k) + _log_factorial(drawn - k)
                 + _log_factorial(total - marked - drawn + k))

    def pick(logs: Column) -> Column:
        weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        whole = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
        start = F.struct(F.lit(0.0).alias("sum"), low.alias("k"))
        return _let(whole, lambda all_: F.aggregate(weights, start, lambda a, w: F.struct(
            (a["sum"] + w).alias("sum"),
            (a["k"] + F.when(a["sum"] + w < chance * all_, 1).otherwise(0)).alias("k")),
            lambda a: F.least(a["k"], high)))
    return _let(F.transform(F.sequence(low, high), weight), pick)


def _uniform(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _halves(quotas: Column, node: Column, seed: int) -> Column:
    """Both halves of a node's quotas, source by source."""
    total = F.aggregate(quotas, F.lit(0), lambda a, q: a + q)
    start = F.struct(total.alias("total"), F.floor(total / 2).cast("int").alias("drawn"),
                     F.array().cast("array<int>").alias("left"))

    def step(a: Column, quota: Column) -> Column:
        chance = _uniform(F.lit(seed), node, F.size(a["left"]))
        return _let(hypergeometric(a["total"], quota, a["drawn"], chance), lambda k: F.struct(
            (a["total"] - quota).alias("total"), (a["drawn"] - k).alias("drawn"),
            F.concat(a["left"], F.array(k)).alias("left")))
    left = F.aggregate(quotas, start, step, lambda a: a["left"])
    return _let(left, lambda half: F.array(half, F.zip_with(quotas, half, lambda q, k: q - k)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], amount: float,
                   most: float) -> DataFrame:
    """Words each source should give, from (source, source_size).

    Sources are weighted in the order of their code points, null last, and
    share ``amount`` times all words. None gives over ``most`` times its size;
    what it leaves is shared by the others. Adds ``number`` and ``target``.
    """
    row = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights))
    known = sizes.withColumn("number", row).withColumn("weight", weight.cast("double")) \
        .withColumn("cap", most * F.col("source_size"))
    everything = Window.partitionBy()
    # Sources reach their cap in this order as the level rises.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = (amount * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
    weights_left = (F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    known = known.withColumn("left", left).withColumn("level", left / weights_left) \
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    # The first source below its cap sets the level for all such sources.
    level = F.max(F.when(~F.col("full"), F.struct(-F.col("cap") / F.col("weight"),
                                                  -F.col("number"), "level"))).over(everything)
    return known.select("source", "number", "source_size", F.when(F.col("full"), F.col("cap"))
                        .otherwise(level["level"] * F.col("weight")).alias("target"))


def _draws(blocks: Column, size: Column, target: Column) -> Column:
    """Numbers of the blocks a source gives, repeats included: every block as
    often as the target holds the whole source, and for the rest those that
    still fit, in permuted order."""
    passes = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("int")
    rest = target - passes * size
    start = F.struct(F.lit(0).cast("bigint").alias("words"),
                     F.array().cast("array<int>").alias("picked"))
    picked = F.aggregate(blocks, start, lambda a, b: F.when(
        a["words"] + b["words"] <= rest,
        F.struct((a["words"] + b["words"]).alias("words"),
                 F.concat(a["picked"], F.array(b["block"])).alias("picked"))).otherwise(a),
        lambda a: a["picked"])
    whole = F.transform(blocks, lambda b: b["block"])
    return F.concat(F.flatten(F.array_repeat(whole, passes)), picked)


def plan_mixture(rows: DataFrame, weights: tuple[int, ...] = (5, 2, 1), amount: float = 1.5,
                 most: float = 2.0, levels: int = 4, seed: int = 11) -> DataFrame:
    """Which blocks go where, from rows (source, block, size).

    One row per source: ``source_size``, ``target`` and ``draws``, an array of
    (block, shard) with one entry for every time the block is taken. There are
    2**``levels`` shards.
    """
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    order = F.xxhash64(F.lit(seed), "source", "block")
    sources = blocks.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(F.struct(order.alias("order"), "block", "words")))
        .alias("blocks"))
    targets = source_targets(sources.select("source", "source_size"), weights, amount, most) \
        .select(F.col("source").alias("of"), "number", "target")
    given = sources.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "number", "source_size", "target",
        _draws(F.col("blocks"), F.col("source_size"), F.col("target")).alias("given")).checkpoint()
    nodes = given.agg(F.transform(F.sort_array(F.collect_list(
        F.struct("number", F.size("given").alias("n")))), lambda s: s["n"]).alias("quotas")) \
        .withColumn("node", F.lit(1))
    for _ in range(levels):
        nodes = nodes.select("node", F.posexplode(_halves(F.col("quotas"), F.col("node"), seed))) \
            .select((F.col("node") * 2 + F.col("pos")).alias("node"), F.col("col").alias("quotas"))
    shares = nodes.select((F.col("node") - (1 << levels)).alias("shard"),
                          F.posexplode("quotas").alias("number", "n")) \
        .groupBy("number").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("shares"))
    shards = F.flatten(F.transform("shares", lambda s: F.array_repeat(s["shard"], s["n"])))
    mixed = F.transform(F.col("given"), lambda b, i: F.struct(
        F.xxhash64(F.lit(seed), "number", b, i).alias("order"), b.alias("block")))
    return given.join(shares, "number").select(
        "source", "source_size", "target",
        F.zip_with(F.sort_array(mixed), shards,
                   lambda d, s: F.struct(d["block"].alias("block"), s.alias("shard"))).alias("draws"))


def _blocked(df: DataFrame, doc_id: str, source: str, text: str) -> DataFrame:
    """``df`` with its source and block under names of their own."""
    key = F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(F.xxhash64(text)))
    return df.withColumns({"__source": F.col(source),
                           "__block": F.pmod(key, F.lit(BLOCKS)).cast("int")})


def _planned(df: DataFrame, text: str, *kept: str) -> tuple[DataFrame, DataFrame]:
    """Sizes of all rows (with the columns ``kept``), and the plan for them."""
    checkpoint_dir(df.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = df.select(*kept, F.col("__source").alias("source"), F.col("__block").alias("block"),
                     size.alias("size")).checkpoint()
    return rows, plan_mixture(rows.select("source", "block", "size"))


def mix_sources(df: DataFrame, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """The mixture: every row of ``df`` as often as the mix takes it (0 to 2
    times), with its output ``shard`` and its ``position`` there, a random key
    to sort by.

    Sizes are counted in words; null and empty texts have none and come with
    their block. A null source is a source of its own. Repeated rows count each.
    Columns ``shard`` and ``position`` of ``df`` are replaced. Reruns agree.
    """
    blocked = _blocked(df.drop("shard", "position"), doc_id, source, text)
    _, plan = _planned(blocked, text)
    draws = plan.select(F.col("source").alias("__of"), F.posexplode("draws").alias("__n", "__d")) \
        .select("__of", "__n", F.col("__d.block").alias("__drawn"), F.col("__d.shard").alias("shard"))
    taken = blocked.join(draws, F.col("__source").eqNullSafe(F.col("__of"))
                         & (F.col("__block") == F.col("__drawn")))
    return taken.withColumn("position", F.xxhash64(F.col(doc_id), F.col("__n"))) \
        .drop("__source", "__block", "__of", "__n", "__drawn")


def in_random_order(mixture: DataFrame, slices: int = 64) -> DataFrame:
    """The rows of each shard of a mixture in random order. A shard is cut into
    ``slices`` parts that are sorted apart, so none has to fit one task."""
    part = F.pmod(F.col("position"), F.lit(slices))
    return mixture.repartition(F.col("shard"), part).sortWithinPartitions("shard", "position")


def document_mixture(documents: DataFrame) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, beside
    its source's size and target."""
    blocked = _blocked(documents, "doc_id", "source", "text")
    rows, plan = _planned(blocked, "text", "doc_id")
    plan = plan.select(F.col("source").alias("of"), "source_size", "target", "draws").checkpoint()
    drawn = plan.select(F.col("of"), F.explode("draws.block").alias("drawn")) \
        .groupBy("of", "drawn").agg(F.count("*").alias("copies"))
    counted = rows.join(drawn, F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("block") == F.col("drawn")), "left").drop("of", "drawn")
    return counted.join(plan.drop("draws"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"))
