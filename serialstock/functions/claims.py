"""Settle requests that compete for the same keys, as if applied one at a time.

A request is accepted when it is valid on its own and no earlier accepted
request holds any of its keys (serials, units, order numbers). A single
"first claim wins" pass is wrong: with A = {s1}, B = {s1, s2}, C = {s2}, A
wins, B loses, and so C wins although B claimed s2 first.

``settle_claims`` decides in rounds. Requests sharing no key with any other are
accepted at once. Of the rest, a request without earlier rivals is accepted,
and one with a single earlier rival gets the opposite of that rival's result.
Such requests form chains. Each points to its rival, and pointers are followed
at doubling distances, so a chain of n requests is decided in log2(n) steps.
Requests with several earlier rivals wait until one of them is accepted or all
are rejected, which takes another round. Each step is checkpointed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialstock.functions.lineage import cut_lineage


MERGED_ROUNDS = 20  # rounds after which their decisions are stored together, to keep plans short


def _rivals(live: DataFrame) -> DataFrame:
    """Per request: ``target``, its only earlier rival, or itself without one or with several.

    ``flips`` is true where the request's result is the opposite of its target's, and ``free``
    where no earlier request shares a key. Only the first two claimants of a key are looked up:
    a later one has several rivals already.
    """
    first = live.groupBy("key").agg(F.min("_ord").alias("_first"))
    keyed = live.join(first, "key")
    second = (keyed.filter(F.col("_ord") > F.col("_first"))
              .groupBy("key").agg(F.min("_ord").alias("_second")))
    rival = F.when(F.col("_ord") > F.col("_first"), F.col("_first"))
    rivals = (keyed.join(second, "key", "left").groupBy("_cid", "_ord")
              .agg(F.min(rival).alias("_low"), F.max(rival).alias("_high"),
                   F.bool_or(F.coalesce(F.col("_ord") > F.col("_second"), F.lit(False)))
                   .alias("_more")))
    flips = F.col("_low").isNotNull() & (F.col("_low") == F.col("_high")) & ~F.col("_more")
    return rivals.select("_cid", "_ord", F.when(flips, F.col("_low")).otherwise(F.col("_ord"))
                         .alias("target"), flips.alias("flips"), F.col("_low").isNull().alias("free"))


def _followed(chain: DataFrame) -> DataFrame:
    """Every request with the end of its chain as ``target``, and ``free`` of that end."""
    while True:
        ahead = chain.select(F.col("_ord").alias("target"), F.col("target").alias("_next"),
                             F.col("flips").alias("_flips"), F.col("free").alias("_free"))
        chain = cut_lineage(chain.join(ahead, "target").select(
            "_cid", "_ord", F.col("_next").alias("target"),
            (F.col("flips") != F.col("_flips")).alias("flips"), F.col("_free").alias("free"),
            (F.col("_next") != F.col("target")).alias("_moved")))
        if chain.filter("_moved").isEmpty():
            return chain


def settle_claims(claims: DataFrame) -> DataFrame:
    """Decide requests from their claimed keys.

    ``claims`` has one row per (request, key): ``_cid`` identifies the request,
    ``_ord`` is its unique position in application order, ``key`` a claimed
    key. Returns ``_cid, accepted`` for every request in ``claims``.
    """
    claims = cut_lineage(claims.select("_cid", "_ord", "key").dropDuplicates(["_cid", "key"]))
    shared = (claims.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).select("key"))
    contested = claims.join(shared, "key", "left_semi").select("_cid").distinct()
    free = (claims.select("_cid").distinct().join(contested, "_cid", "left_anti")
                  .withColumn("accepted", F.lit(True)))
    live = cut_lineage(claims.join(contested, "_cid", "left_semi"))
    decided = [free]
    while not live.isEmpty():
        chained = (_followed(_rivals(live)).filter("free")
                   .select("_cid", (~F.col("flips")).alias("accepted")))
        won_keys = (live.join(chained.filter("accepted"), "_cid", "left_semi")
                    .select("key").distinct())
        losers = (live.join(won_keys, "key", "left_semi").select("_cid").distinct()
                  .join(chained, "_cid", "left_anti").withColumn("accepted", F.lit(False)))
        settled = chained.unionByName(losers)
        decided.append(settled)
        if len(decided) > MERGED_ROUNDS:
            decided = [cut_lineage(reduce(DataFrame.unionByName, decided))]
        # The round's decisions are recomputed cheaply from the checkpointed frame they
        # came from; only what stays undecided is materialized for the next round.
        live = cut_lineage(live.join(settled, "_cid", "left_anti"))
    return reduce(DataFrame.unionByName, decided)
