"""Distributed primitives against brute force on small random inputs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from serialstock.functions import claims
from serialstock.functions.claims import settle_claims
from serialstock.functions.lineage import cut_lineage
from serialstock.functions.ordinals import global_rank, numbered_copies, prefix_scan
from serialstock.functions.text import natural_key, strip_ws
from serialstock.operators.allocation import spread_over_supply


def greedy(requests):
    taken, accepted = set(), set()
    for rid, keys in sorted(requests.items()):
        if not (set(keys) & taken):
            accepted.add(rid)
            taken |= set(keys)
    return accepted


def claims_frame(spark, requests):
    rows = [(rid, rid, key) for rid, keys in requests.items() for key in keys]
    return spark.createDataFrame(rows, "_cid long, _ord long, key string")


def test_chain_is_not_first_claim_wins(spark):
    requests = {1: ["s1"], 2: ["s1", "s2"], 3: ["s2"]}
    out = {r["_cid"]: r["accepted"] for r in settle_claims(claims_frame(spark, requests)).collect()}
    assert out == {1: True, 2: False, 3: True}


def test_chain_of_a_thousand_settles_in_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(claims, "cut_lineage", lambda df: steps.append(1) or cut_lineage(df))
    requests = {i: [f"k{i}", f"k{i + 1}"] for i in range(1, 1001)}
    out = {r["_cid"] for r in settle_claims(claims_frame(spark, requests)).collect()
           if r["accepted"]}
    assert out == greedy(requests)
    assert len(steps) < 16


def test_quantities_are_numbered_in_blocks_over_several_tasks(spark):
    rows = spark.createDataFrame([(1, 25), (2, 1), (3, 10), (4, 0), (5, None)], "id long, n long")
    out = numbered_copies(rows, "n", "i", block=10).withColumn("task", F.spark_partition_id())
    found = [(r["id"], r["i"]) for r in out.collect()]
    assert sorted(found) == [(1, i) for i in range(1, 26)] + [(2, 1)] + [(3, i) for i in range(1, 11)]
    million = numbered_copies(spark.createDataFrame([(1, 10**6)], "id long, n long"), "n", "i", block=10**4)
    assert million.groupBy(F.spark_partition_id()).count().count() > 2


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.lists(st.sampled_from("abcdefgh"), min_size=1,
                                                     max_size=3), min_size=1, max_size=25))
def test_claims_match_greedy(spark, requests):
    out = {r["_cid"] for r in settle_claims(claims_frame(spark, requests)).collect()
           if r["accepted"]}
    assert out == greedy(requests)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 9)), min_size=1, max_size=60))
def test_prefix_scan_matches_python(spark, rows):
    data = [(i, g, v if v >= 0 else None) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, v long")
    out = prefix_scan(df, [F.col("g").asc(), F.col("id").desc()], rank="r",
                      sums={"s": F.col("v")}, fills={"f": F.col("v")}, buckets=3).collect()
    order = sorted(data, key=lambda x: (x[1], -x[0]))
    total, last, want = 0, None, {}
    for pos, (i, _, v) in enumerate(order, 1):
        total += v or 0
        last = v if v is not None else last
        want[i] = (pos, total, last)
    assert {r["id"]: (r["r"], r["s"], r["f"]) for r in out} == want


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 500).withColumn("k", (F.col("id") * 7919) % 13)
    ranked = global_rank(df, [F.col("k").asc(), F.col("id").asc()], "r")
    assert sorted(r["r"] for r in ranked.collect()) == list(range(1, 501))


def brute_spread(demand, supply):
    units = [pid for pid, n in supply for _ in range(n)]
    out, pos = {}, 0
    for did, q in demand:
        for _ in range(q):
            key = (did, units[pos] if pos < len(units) else None)
            out[key] = out.get(key, 0) + 1
            pos += 1
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=8),
       st.lists(st.integers(0, 6), min_size=0, max_size=6))
def test_spread_matches_unit_by_unit(spark, demand_q, supply_q):
    demand = [(i + 1, q) for i, q in enumerate(demand_q)]
    supply = [(100 + i, q) for i, q in enumerate(supply_q)]
    d = spark.createDataFrame([(i, f"o{i}", q, i) for i, q in demand],
                              "demand_id long, order_id string, quantity long, _ord long")
    s = spark.createDataFrame([(p, q, r + 1) for r, (p, q) in enumerate(supply)],
                              "product_id long, available long, rank long")
    got = {(r["demand_id"], r["product_id"]): r["quantity"]
           for r in spread_over_supply(d, s).collect()}
    assert got == brute_spread(demand, [(p, q) for p, q in supply if q > 0])


def test_strip_matches_python(spark):
    # Made-up serial texts with assorted white space around them.
    texts = ["  AB123 ", "\tCD456\n", " EF789　", " ", "", " x y ", "\x1cZ\x85"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r["s"] for r in df.select(strip_ws(F.col("t")).alias("s")).collect()] == \
        [t.strip() for t in texts]


def test_natural_key_orders_digit_runs_as_numbers(spark):
    ids = ["A10", "a2", "A2b", "B1", "10", "9", "A02", "ssd-1"]
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r["id"] for r in df.orderBy(natural_key(F.col("id")), "id").collect()]
    assert got == ["9", "10", "A02", "a2", "A2b", "A10", "B1", "ssd-1"]


def test_natural_key_compares_digit_runs_of_any_length(spark):
    ids = ["A" + "9" * 41, "A1" + "0" * 41, "A" + "0" * 50 + "7"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert [r["id"] for r in df.orderBy(natural_key(F.col("id"))).collect()] == [
        ids[2], ids[0], ids[1]]
