"""The order batch against a one-document-at-a-time model, plus the rows it posts."""

import collections

import pytest
from pyspark.sql import functions as F

import sequential_model
from serialstock.operators import fulfilment, sync
from serialstock.plans import fulfilment as jobs
from serialstock.sources.feed import read_order_feed, with_ship_times
from serialstock.sources.tables import load_tables


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_statuses_match_sequential_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = collections.Counter(
        (r["number"], r["status"], r["n_serials"]) for r in jobs.order_sync(spark, folder).collect())
    want = collections.Counter((n, s, k) for n, s, _, k in sequential_model.run(folder))
    assert got == want


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_validate_serials_matches_sequential_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = collections.Counter((r["number"], r["status"], r["bad_serial"])
                              for r in jobs.validate_serials(spark, folder).collect())
    want = collections.Counter((n, s, b) for n, s, b, _ in
                               sequential_model.run(folder, mode="validate")
                               if s not in ("skip", "not_shipped", "late"))
    assert got == want


def made_up_documents(spark, small):
    """Documents made up for the test that tie but for their allocations, or share a number."""
    feed = spark.read.parquet(f"{small}/order_feed.parquet")
    held = [r[0] for r in spark.read.parquet(f"{small}/inventory_units.parquet")
            .filter("not sold and serial_number <> 'NOSER'").select("serial_number").limit(2).collect()]

    def lines(*quantities):
        return [{"line_items": [{"quantity": q, "sellable": {"sku_code": "P-1"}} for q in quantities]}]

    at = "2025-07-11T18:00:00Z"
    one, two = [{"text": held[0]}], [{"text": held[1]}]
    rows = [("T-1", at, one, lines(2)), ("T-1", at, one, lines(1)), ("T-2", at, [], []), ("T-2", at, [], []),
            ("T-2", at, None, None), ("T-2", at, two, lines(1)), ("T-2", at, two, lines(1, 0))]
    return [spark.createDataFrame(part, feed.schema).coalesce(1) for part in (rows, rows[::-1])]


def test_ties_are_settled_by_allocations_and_empty_orders_leave_their_number(spark, small):
    t = load_tables(spark, small)
    for feed in made_up_documents(spark, small):
        rows = [tuple(row.asDict(recursive=True)[name] for name in feed.columns) for row in feed.collect()]
        got = collections.Counter((r["number"], r["status"]) for r in sync.sync_orders(
            with_ship_times(feed), t, "2025-07-11T19:00:00Z").statuses.collect())
        want = collections.Counter((n, s) for n, s, _, _ in sequential_model.run(small, feed=rows))
        assert got == want and got["T-1", "accepted"] == 1 and got["T-2", "accepted"] == 4
        screened = collections.Counter((r["number"], r["status"]) for r in fulfilment.validate_serials(
            with_ship_times(feed), t, "2025-07-11T19:00:00Z").collect())
        assert screened == {("T-1", "accepted"): 1, ("T-2", "accepted"): 4, ("T-2", "already_processed"): 1}


def test_rejected_orders_are_queued_once_per_order_and_sku(spark, small):
    t = load_tables(spark, small)
    result = sync.sync_orders(read_order_feed(spark, small), t, "2025-07-11T19:00:00Z")
    rejected = {(n, s) for n, s, _, _ in sequential_model.run(small)
                if s in ("count_mismatch", "serial_not_found", "serial_sold")}
    skus = {(r["number"], r["sku"]) for r in read_order_feed(spark, small).select(
        "number", F.explode("allocations").alias("a")).select("number", F.explode("a.line_items").alias("i"))
        .select("number", F.lower("i.sellable.sku_code").alias("sku")).collect()}
    present = {(r["order_id"], r["sku"]) for r in t.manual_review.collect()}
    numbers = {n for n, _ in rejected}
    queued = [(r["order_id"], r["sku"]) for r in result.reviews.collect()]
    assert len(queued) == len(set(queued)) and not set(queued) & present
    assert set(queued) <= skus and {n for n, _ in queued} <= numbers
    assert numbers <= {n for n, _ in set(queued) | present}


def test_sync_posts_each_accepted_serial_once_and_sells_it(spark, small):
    t = load_tables(spark, small)
    result = sync.sync_orders(read_order_feed(spark, f"{small}/order_feed.parquet"), t,
                              "2025-07-11T19:00:00Z")
    posted = result.posted
    assert posted.count() == posted.select("serial_number", "order_id").distinct().count()
    accepted = result.statuses.filter("status = 'accepted'").select("number").distinct()
    assert posted.join(accepted, posted.order_id == accepted.number, "left_anti").count() == 0
    units = result.tables.inventory_units
    sold_now = units.join(posted.select("serial_number").distinct(), "serial_number", "left_semi")
    assert sold_now.filter(~F.coalesce(F.col("sold"), F.lit(False))).count() == 0
    before = t.inventory_log.count()
    assert result.tables.inventory_log.count() >= before + posted.count()
    assert result.tables.inventory_log.select("log_id").distinct().count() == \
        result.tables.inventory_log.count()


def test_rerunning_a_batch_on_its_own_output_changes_no_stock(spark, small, tmp_path):
    feed = read_order_feed(spark, f"{small}/order_feed.parquet")
    first = sync.sync_orders(feed, load_tables(spark, small), "2025-07-11T19:00:00Z")
    out = str(tmp_path / "after")
    jobs.write_tables(first.changed(), out)
    after = load_tables(spark, small).with_tables(
        **{n: spark.read.parquet(f"{out}/{n}") for n in first.changed()})
    second = sync.sync_orders(feed, after, "2025-07-11T19:00:00Z")
    assert second.posted.count() == 0
    assert second.statuses.filter("status = 'accepted'").count() == \
        second.statuses.filter("status = 'accepted' AND n_serials = 0").count()
    assert second.fifo.count() == 0


def test_stage_counts_agree(spark, small):
    t = load_tables(spark, small)
    shaped = fulfilment.prepare_feed(read_order_feed(spark, f"{small}/order_feed.parquet"),
                                     t.rules)
    counts = fulfilment.check_serial_counts(shaped)
    serials = fulfilment.extract_serials(shaped)
    lines = fulfilment.expand_order_lines(shaped)
    assert serials.count() == counts.agg(F.sum("n_serials")).first()[0]
    assert lines.agg(F.sum("expected")).first()[0] == counts.agg(F.sum("expected")).first()[0]
    ready = shaped.filter(~F.col("has_null_sku") & (F.col("n_serials") == F.col("expected")))
    dealt = fulfilment.deal_serials(ready)
    assert dealt.count() == ready.agg(F.sum("n_serials")).first()[0]


def test_allocation_conserves_demand(spark, medium):
    from serialstock.operators import allocation
    t = load_tables(spark, medium)
    reviews = (t.manual_review.filter("sku = 'SSD-1TB' AND resolved = false")
               .withColumn("quantity", F.get_json_object("metadata", "$.unallocated")
                           .try_cast("bigint"))
               .filter("quantity > 0")
               .select(F.col("review_id").alias("demand_id"), "order_id", "quantity",
                       F.col("review_id").alias("_ord"), F.col("created_at").alias("event_time")))
    demanded = reviews.agg(F.sum("quantity")).first()[0]
    fifo = allocation.allocate_fifo(reviews, t)
    assert fifo.allocations.select("unit_id").distinct().count() == fifo.allocations.count()
    rest = (fifo.remaining.filter("remaining > 0")
            .select("demand_id", "order_id", F.col("remaining").alias("quantity"), "_ord",
                    "event_time"))
    soft = allocation.allocate_soft(rest, fifo.tables)
    placed = soft.allocations.agg(F.sum("quantity")).first()[0] or 0
    assert fifo.allocations.count() + placed == demanded


def test_statuses_do_not_depend_on_partitioning(spark, small):
    feed = read_order_feed(spark, f"{small}/order_feed.parquet")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            statuses = fulfilment.order_statuses(feed, load_tables(spark, small),
                                                 "2025-07-11T19:00:00Z")
            results.append(collections.Counter((r["number"], r["status"])
                                               for r in statuses.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_results_do_not_depend_on_session_time_zone(spark, small):
    def snapshot():
        feed = sorted(tuple(r) for r in jobs.read_feed(spark, small).collect())
        shipped = sorted(tuple(r) for r in jobs.select_shipped(spark, small).collect())
        statuses = collections.Counter(tuple(r) for r in jobs.order_sync(spark, small).collect())
        return feed, shipped, statuses
    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
