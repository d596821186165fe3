"""Global ordinals, running sums and forward fills without a single-task window.

An un-partitioned window moves every row into one task. ``prefix_scan``
deals the rows to ranges on the sort order, scans each range in parallel,
totals each range, and adds the totals of the earlier ranges (one small row
per range, broadcast). The order must be total (end it with a
unique column) for the result to be repeatable. The bucketed rows are
checkpointed (a reliable checkpoint in the shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialstock.functions.lineage import cut_lineage
from serialstock.session import shuffle_partitions

def prefix_scan(df: DataFrame, order: list[Column], *, rank: str | None = None,
                sums: dict[str, Column] | None = None,
                fills: dict[str, Column] | None = None,
                buckets: int | None = None) -> DataFrame:
    """Add a 1-based rank, inclusive running sums and last-non-null fills over ``order``.

    ``sums`` maps output names to numeric expressions (null counts as 0);
    ``fills`` maps output names to expressions whose last non-null value so
    far (current row included) is carried forward.
    """
    sums = sums or {}
    fills = fills or {}
    n = buckets or shuffle_partitions(df.sparkSession)
    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"_sv_{name}", F.coalesce(expr, F.lit(0)))
    for name, expr in fills.items():
        staged = staged.withColumn(f"_fv_{name}", expr)
    # Range bounds come from a sample whose rows depend on upstream task
    # order, so the bucketed rows are checkpointed once: the in-range scan and
    # the per-range totals must see the same buckets, also after a task retry.
    ranged = cut_lineage(staged.repartitionByRange(n, *order)
                         .withColumn("_pb", F.spark_partition_id()))
    w = Window.partitionBy("_pb").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_prn", F.row_number().over(w))
    for name in sums:
        local = local.withColumn(f"_sl_{name}", F.sum(f"_sv_{name}").over(running))
    for name in fills:
        local = local.withColumn(f"_fl_{name}",
                                 F.last(f"_fv_{name}", ignorenulls=True).over(running))

    summary_aggs = [F.count(F.lit(1)).alias("_pn")]
    summary_aggs += [F.sum(f"_sv_{name}").alias(f"_st_{name}") for name in sums]
    summary_aggs += [F.max_by(f"_fv_{name}", F.when(F.col(f"_fv_{name}").isNotNull(),
                                                    F.col("_prn"))).alias(f"_ft_{name}")
                     for name in fills]
    summary = local.groupBy("_pb").agg(*summary_aggs)
    before = Window.orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_pb",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_co_rank"),
        *[F.coalesce(F.sum(f"_st_{name}").over(before), F.lit(0)).alias(f"_co_{name}")
          for name in sums],
        *[F.last(f"_ft_{name}", ignorenulls=True).over(before).alias(f"_cf_{name}")
          for name in fills],
    )
    # One carry row per range: the broadcast side is bounded by the bucket count.
    out = local.join(F.broadcast(carry), "_pb")
    if rank:
        out = out.withColumn(rank, (F.col("_prn") + F.col("_co_rank")).cast("bigint"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_sl_{name}") + F.col(f"_co_{name}"))
    for name in fills:
        out = out.withColumn(name, F.coalesce(F.col(f"_fl_{name}"), F.col(f"_cf_{name}")))
    helper = [c for c in out.columns if c.startswith(("_sv_", "_fv_", "_sl_", "_fl_",
                                                      "_co_", "_cf_"))]
    return out.drop("_pb", "_prn", *helper)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in the total order ``order``."""
    return prefix_scan(df, order, rank=name)


def max_id(df: DataFrame, col: str) -> int:
    """Largest ``col`` of ``df`` (0 when empty): one scalar aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def with_fresh_ids(new_rows: DataFrame, order: list[Column], existing: DataFrame,
                   id_col: str) -> DataFrame:
    """Number ``new_rows`` after the largest ``id_col`` of ``existing``, in ``order``."""
    base = max_id(existing, id_col)
    ranked = global_rank(new_rows, order, "_new_rank")
    return (ranked.withColumn(id_col, (F.lit(base) + F.col("_new_rank")).cast("bigint"))
                  .drop("_new_rank"))


def with_slot_ids(new_rows: DataFrame, slot: Column, existing: DataFrame,
                  id_col: str) -> DataFrame:
    """Number ``new_rows`` after the largest ``id_col`` of ``existing`` by a unique positive slot.

    For rows that already carry a unique position (a document's serial slot, a
    supply position), this gives fresh ids without another ordering pass; the
    ids are unique and increase with the slot, though not necessarily dense.
    """
    base = max_id(existing, id_col)
    return new_rows.withColumn(id_col, (F.lit(base) + slot).cast("bigint"))


def flag_first(df: DataFrame, keys: list[str], order_col: str, flag: str) -> DataFrame:
    """Flag the row with the smallest ``order_col`` of each key.

    A grouped ``min`` (combined map-side, so a hot key costs one small partial
    per task) joined back on the key, instead of a window that would move a
    hot key's rows into one task. Rows with a null key are never first.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias("_first_ord"))
    return (df.join(firsts, keys, "left")
              .withColumn(flag, F.coalesce(F.col(order_col) == F.col("_first_ord"),
                                           F.lit(False)))
              .drop("_first_ord"))


def numbered_copies(df: DataFrame, quantity: str, number: str, block: int = 100_000) -> DataFrame:
    """Each row ``quantity`` times, numbered from 1; rows without a positive quantity vanish.

    Large quantities are first cut into blocks, which are dealt over the tasks and expanded
    there, so one row never has to grow into millions in a single task.
    """
    start = F.col("_block") * block
    blocks = df.filter(F.col(quantity) > 0).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       F.floor((F.col(quantity) - 1) / block).cast("bigint"))))
    dealt = blocks.repartition(shuffle_partitions(df.sparkSession), *blocks.columns)
    return dealt.withColumn(number, F.explode(F.sequence(
        start + 1, F.least(start + block, F.col(quantity).cast("bigint"))))).drop("_block")
