"""Join helpers that keep null and placeholder keys off the join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_by_key(df: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``key`` is in ``keys`` (single column ``_hit``).

    Rows whose key is null skip the join, so a mass of null or placeholder keys
    never lands on one join partition.
    """
    keyed = df.withColumn("_key", key)
    hits = keys.select("_hit").filter(F.col("_hit").isNotNull()).distinct()
    matched = (keyed.filter(F.col("_key").isNotNull())
               .join(hits, F.col("_key") == F.col("_hit"), "left")
               .withColumn(flag, F.col("_hit").isNotNull()).drop("_hit"))
    unkeyed = keyed.filter(F.col("_key").isNull()).withColumn(flag, F.lit(False))
    return matched.unionByName(unkeyed).drop("_key")
