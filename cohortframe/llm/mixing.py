"""Mixing sources to target weights.

Each source has a target of words. The words are handed out in equal blocks by the method of
Sainte-Laguë: the next block goes to the party with the highest quotient target / (2 blocks + 1).
This gives integer quotas, first to the sources, then to the shards into which a source's
documents are dealt. A shard lays its documents in seeded order and takes as many blocks from the
front as its quota says, starting again when it reaches the end.

Large sources have more shards, so one that holds a third of the table is spread like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.llm.tables import WHITE_SPACE_RUN, stored, words_of


@dataclass(frozen=True)
class MixPlan:
    """``weights`` go to the sources in order of their names, null last, over and over."""

    weights: tuple[int, ...] = (5, 2, 1)
    total_share: float = 1.5
    max_repeats: int = 2
    block_words: int = 128
    shard_words: int = 250_000
    max_shards: int = 4096
    seed: int = 42


def source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Targets follow the weights; one that would pass ``max_repeats`` times its source's size stops
    there, and the others share the excess by weight. Sources are taken in the order in which
    they reach their limit, so running sums replace repeated sharing.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.array(*map(F.lit, plan.weights))[(position - 1) % len(plan.weights)]
    ranked = sizes.withColumn("weight", weight).withColumn("limit", plan.max_repeats * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    full_before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = ranked.withColumn("total", plan.total_share * F.sum("source_size").over(everything)).withColumn(
        "per_weight", (F.col("total") - full_before) / weight_left)
    full = F.col("per_weight") * F.col("weight") > F.col("limit")
    level = F.coalesce(F.max(F.when(~full, F.col("per_weight"))).over(everything), F.lit(0.0))
    target = F.when(full, F.col("limit").cast("double")).otherwise(level * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, group: list[str], order: Column, size: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the ``seats`` of each group, by highest quotients of ``size``.

    No party's quota is far from its exact share. The quotients that are certain to win are counted
    by a formula; only the doubtful ones, three for each party on average, are ranked.
    """
    everyone = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    share = F.col(size) / F.greatest(F.sum(size).over(everyone), F.lit(1e-9))
    half = F.count(F.lit(1)).over(everyone) / 2
    bounded = parties.withColumns({
        "low": F.greatest(F.lit(0), F.ceil(share * (F.col(seats) - half) - 0.5)).cast("long"),
        "high": F.floor(share * (F.col(seats) + half) + 0.5).cast("long")})
    open_seats = bounded.withColumn("open", F.col(seats) - F.sum("low").over(everyone)).withColumn("party", F.struct(*parties.columns))
    tried = F.when(F.col("high") > F.col("low"), F.sequence(F.col("low") + 1, F.col("high"))).otherwise(F.array().cast("array<bigint>"))
    ranked = open_seats.select("*", F.explode_outer(tried).alias("k")).withColumn("won", F.when(
        F.row_number().over(everyone.orderBy((F.col(size) / (2 * F.col("k") - 1)).desc_nulls_last(), order, "k")) <= F.col("open"), 1
    ).otherwise(0) * F.col("k").isNotNull().cast("int"))
    counted = ranked.groupBy("party").agg((F.max("low") + F.sum("won")).alias("quota"))
    return counted.select("party.*", "quota")


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan(), text: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` for every row.

    ``size`` counts the text's words (null: none) and ``taken`` those in the mix, repeats counted,
    at most ``max_repeats`` times the size. A null source is a source of its own. Repeated rows
    are taken each on its own account. The same rows and plan give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", F.size(words_of(F.col(text))).cast("long").alias("size")), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), plan).withColumns({
        "n_shards": F.least(F.lit(plan.max_shards), F.greatest(F.lit(1), F.ceil(F.col("source_size") / plan.shard_words))).cast("int"),
        "blocks": F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / plan.block_words).cast("long")})
    sources = stored(apportion(targets, [], F.col("source"), "target", "blocks"), "source-quotas").withColumnRenamed("quota", "source_quota")
    same_source = sized["source"].eqNullSafe(sources["source"])
    key = F.xxhash64(F.lit(plan.seed), F.col("doc_id"))
    dealt = sized.join(F.broadcast(sources) if sources.count() <= 10_000 else sources, same_source).select(
        sized["*"], "source_size", "target", "source_quota", key.alias("key"),
        F.pmod(F.shiftright(key, 20), F.col("n_shards")).alias("shard"))
    shards = dealt.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    quotas = stored(apportion(shards, ["source"], F.col("shard"), "shard_size", "source_quota"), "shard-quotas").select(
        F.col("source").alias("s"), F.col("shard").alias("k"), "shard_size",
        F.least(F.col("quota") * plan.block_words, plan.max_repeats * F.col("shard_size")).alias("words"))
    laid = Window.partitionBy("source", "shard").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(laid), F.lit(0))).join(
        quotas, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("k")))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def write_mix(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself, with the columns of ``docs``: documents taken twice are there twice, and one
    taken in part has its first words, white space between them unchanged. Rows that share a
    ``doc_id`` get the same share."""
    taken = mix_sources(docs, plan).groupBy(F.col("doc_id").alias("id")).agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    # The table's own columns travel in one, so that their names don't matter.
    read = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own_id"), "text")
    rows = read.join(taken.where("taken > 0"), F.col("own_id").eqNullSafe(F.col("id"))).withColumn(
        "left", F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size"))),
                                      lambda i: F.least(F.col("size"), F.col("taken") - i * F.col("size")))))
    # Every piece but a leading run of white space is a word with the white space after it.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    first = F.col("left") + F.col("text").rlike("^" + WHITE_SPACE_RUN).cast("int")
    cut = F.when(F.col("left") < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), first.cast("int")), "")).otherwise(F.col("text"))
    out = rows.select("row", cut.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
