"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Each source gets a target share of the words, at most a set number of times its own size. The documents of a
source lie in blocks of a random permutation. A binary tree over the output shards splits the exact number of
blocks that every source contributes: at each node the left half draws its blocks without replacement from all
sources at once, which is a multivariate hypergeometric draw of counts. The shards then take disjoint ranges of
each source's permuted blocks, and shuffle their documents locally. All draws are hashes of a seed, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.text import whole_text, word_count
from tallybook.session import ensure_checkpoint_dir

#: ln(n!) exactly for small n, by Stirling's series beyond.
_LN_FACTORIAL = ("CASE WHEN {x} <= 20 THEN ln(factorial(int({x}))) ELSE {x} * ln({x}) - {x} + 0.5 * ln(2 * pi() * {x})"
                 " + 1 / (12 * {x}) - 1 / (360 * {x} * {x} * {x}) END")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Weights go round over the sources by code point, null last. The total is ``share`` of all sizes. A source
    above ``most`` times its size stops there, and the rest is shared again by weight until none is above:
    sources fill in the order of their limit per weight, so the common level is found in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("turn", F.row_number().over(filling)).withColumn("level", left / weight_left)
    # The first source that stays below its limit sets the level of all that fill later.
    below = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("turn", "level"))
    rows = rows.withColumn("level", F.min(below).over(everything)["level"])
    return rows.withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))) \
        .select("source", "source_size", "target")


def _draw(seed: int) -> str:
    """SQL: counts that the left child draws from ``counts``, source by source.

    With N blocks left, K of them of this source, and m still to draw, k follows the hypergeometric law. Its
    inverse distribution function runs over every k within 12 standard deviations of the mode.
    """
    factorials = [_LN_FACTORIAL.format(x=f"double({x})") for x in ("k", "c - k", "s.m - k", "s.n - c - s.m + k")]
    log_p = "0D" + "".join(f" - ({f})" for f in factorials)
    mode = "floor((s.m + 1D) * (c + 1D) / (s.n + 2D))"
    spread = "bigint(12 * sqrt(s.m * double(c) / greatest(s.n, 1) + 1) + 12)"
    ks = (f"sequence(greatest(0L, s.m - (s.n - c), bigint({mode}) - {spread}), "
          f"least(c, s.m, bigint({mode}) + {spread}))")
    weights = f"transform({ks}, k -> struct(k AS k, {log_p} AS l))"
    scaled = f"transform(array({weights}), w -> transform(w, x -> struct(x.k AS k, exp(x.l - array_max(transform(w, y -> y.l))) AS p)))[0]"
    uniform = f"(pmod(xxhash64({seed}, node, size(s.drawn)), 1000000007) + 0.5D) / 1000000007D"
    pick = (f"transform(array({scaled}), w -> aggregate(w, struct(0D AS sum, -1L AS k), (a, x) -> struct(a.sum + x.p AS sum, "
            f"IF(a.k < 0 AND a.sum + x.p >= {uniform} * aggregate(w, 0D, (t, y) -> t + y.p), x.k, a.k) AS k), "
            "a -> IF(a.k < 0, w[size(w) - 1].k, a.k)))[0]")
    return ("aggregate(counts, struct(aggregate(counts, 0L, (t, c) -> t + c) AS n, take AS m, cast(array() AS array<bigint>) AS drawn), "
            f"(s, c) -> transform(array({pick}), k -> struct(s.n - c AS n, s.m - k AS m, concat(s.drawn, array(k)) AS drawn))[0], "
            "s -> s.drawn)")


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Splits the block counts of all sources (``key``, ``blocks``) over shards: ``key``, ``shard``, ``blocks``.

    Every source's counts add up to its quota, and shards hold equally many blocks, give or take one a level.
    """
    ordered = quotas.agg(F.sort_array(F.collect_list(F.struct("key", F.col("blocks").cast("long").alias("blocks")))).alias("all"))
    nodes = ordered.selectExpr("transform(all, x -> x.key) AS keys", "transform(all, x -> x.blocks) AS counts",
                               "0L AS low", f"{shards}L AS high", "1L AS node")
    total = "aggregate(counts, 0L, (t, c) -> t + c)"
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        half = nodes.selectExpr("*", "(low + high) DIV 2 AS mid").selectExpr(
            "*", f"IF(high - low < 2, 0L, {total} * (mid - low) DIV (high - low)) AS take")
        drawn = half.selectExpr("*", f"IF(high - low < 2, counts, {_draw(seed)}) AS part")
        children = ("IF(high - low < 2, array(named_struct('c', counts, 'l', low, 'h', high, 'n', node)), array("
                    "named_struct('c', part, 'l', low, 'h', mid, 'n', 2 * node), "
                    "named_struct('c', zip_with(counts, part, (a, b) -> a - b), 'l', mid, 'h', high, 'n', 2 * node + 1)))")
        nodes = drawn.selectExpr("keys", f"explode({children}) AS x").selectExpr(
            "keys", "x.c AS counts", "x.l AS low", "x.h AS high", "x.n AS node")
    return nodes.selectExpr("low AS shard", "explode(arrays_zip(keys, counts)) AS q").selectExpr(
        "q.keys AS key", "shard", "q.counts AS blocks")


def _shuffled(col: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), col)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0,
                shards: int = 16, blocks: int = 256, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Every input row (``row``: all its columns, or those to ``keep``, so that no others move) with a struct ``mix``: ``size`` (words), ``source_size``, ``target``, ``taken`` (words taken,
    repeats counted) and ``shards`` (one entry for each time the document is taken).

    A source with target t and size s takes all its documents t / s times, rounded down, and then documents in
    permuted order until the target is met to within half a document. ``blocks``, the blocks per source, should
    grow with the table so that a block stays small. Null text has no words; null is a source of its own, the
    last; rows that repeat are documents of their own; an empty input gives an empty result.
    """
    # A named key instead of the source itself joins null sources too.
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    facts = F.struct(F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("key"),
                     F.pmod(F.shiftright(place, 20), F.lit(blocks)).alias("block"), place.alias("place"),
                     word_count(whole_text(text_col)).alias("size"))
    slim = docs.select(F.col(source_col).alias("source"), facts.alias("f")).select("source", "f.*")
    # The tables by block are small and used several times, so each is computed once.
    ensure_checkpoint_dir(docs.sparkSession)
    sized = slim.groupBy("source", "key", "block").agg(F.sum("size").alias("words")).checkpoint()
    sizes = sized.groupBy("source", "key").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    targets = targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    targets = targets.withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
    targets = targets.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("rounds") * F.col("source_size")))

    permuted = Window.partitionBy("key").orderBy(_shuffled(F.col("block"), seed), "block")
    table = sized.drop("source").join(targets, "key").withColumn("rank", F.row_number().over(permuted) - 1)
    table = table.withColumn("before", F.sum("words").over(permuted) - F.col("words")).checkpoint()
    # The block in which the rest ends takes documents in permuted order, up to a last place.
    ending = table.where("before < rest AND rest <= before + words").select("key", "block", (F.col("rest") - F.col("before")).alias("room"))
    inside = Window.partitionBy("key", "block").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = slim.drop("source").join(ending, ["key", "block"]).withColumn("upto", F.sum("size").over(inside)) \
        .where(F.col("upto") - F.col("size") / 2 <= F.col("room")).groupBy("key", "block").agg(F.max("place").alias("last"))
    table = table.join(last, ["key", "block"], "left").withColumn(
        "last", F.when(F.col("before") + F.col("words") < F.col("rest"), F.lit(2**63 - 1)).otherwise(F.col("last"))).checkpoint()

    # Blocks are drawn once for each round, and once more where the rest reaches.
    units = table.select("key", "block", "rank", F.explode(F.expr(
        "sequence(0L, bigint(rounds) + IF(last IS NULL, 0, 1))")).alias("round"), "rounds", "last")
    units = units.where((F.col("round") < F.col("rounds")) | ((F.col("round") == F.col("rounds")) & F.col("last").isNotNull()))
    drawn = units.withColumn("slot", F.row_number().over(Window.partitionBy("key").orderBy("round", "rank"))).checkpoint()
    quotas = split_quotas(drawn.groupBy("key").agg(F.count("*").alias("blocks")), shards, seed).where("blocks > 0")
    until = F.sum("blocks").over(Window.partitionBy("key").orderBy("shard"))
    slots = quotas.withColumn("until", until).select("key", "shard", F.explode(F.expr("sequence(until - blocks + 1, until)")).alias("slot"))
    placed = drawn.join(slots, ["key", "slot"]).groupBy("key", "block").agg(
        F.sort_array(F.collect_list(F.struct("round", "shard"))).alias("units"))
    plan = table.select("key", "block", "source_size", "target", "rounds", "last").join(placed, ["key", "block"], "left").checkpoint()

    columns = docs.columns if keep is None else keep
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), facts.alias("f")).select("row", "f.*")
    times = F.col("rounds") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    out = packed.join(plan, ["key", "block"]).withColumn("times", times.cast("int"))
    shards_of = F.transform(F.slice(F.coalesce("units", F.array().cast("array<struct<round:bigint,shard:bigint>>")), F.lit(1), F.col("times")),
                            lambda u: u["shard"])
    mix = F.struct("size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), shards_of.alias("shards"))
    return out.select("row", mix.alias("mix"))


def write_order(mixed: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The mixture itself: each document as often as it is taken, one partition for each shard and shuffled within it,
    with its original columns only."""
    rows = mixed.select("row", F.posexplode("mix.shards").alias("time", "shard"))
    order = F.xxhash64(F.lit(seed + 1), "row", "time")
    return rows.withColumn("order", order).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("order").select("row.*")
