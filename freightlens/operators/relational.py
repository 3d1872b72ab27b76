"""Relational building blocks.

Most are one-liners over Spark built-ins; they exist to fix the semantics the
plans rely on (null ordering, sorted string lists, exact duplicates counted
once) and to keep hot keys from landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import config


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, padding missing columns with nulls."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def position_in_group(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
                      bucket_bits: int = 16) -> DataFrame:
    """1-based position of ``order_col`` (a long, unique within a group) inside its key group.

    A plain ``row_number`` window sorts each group in one task, which stalls
    when one key (for example a null key) holds a large share of the rows.
    Here each group is cut into buckets of ``2**bucket_bits`` consecutive
    order values: rows are numbered inside (key, bucket) partitions, whose
    size is bounded, and each bucket adds the row count of the buckets before
    it. The per-bucket counts are a small aggregate, so the only window over a
    whole group runs on at most one row per bucket.
    """
    # Nulls form a group of their own. The group's columns are never null, so the window and the join
    # below ask for the same partitioning and the rows are shuffled once.
    group = [f"_group_{i}" for i in range(2 * len(keys))]
    parts = [part for k in keys for part in (F.col(k).isNull(), F.coalesce(F.col(k).cast("string"), F.lit("")))]
    rows = df.select("*", *[part.alias(name) for part, name in zip(parts, group)],
                     F.shiftright(F.col(order_col), bucket_bits).alias("_bucket"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        *group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(order_col))
    return rows.withColumn("_inner", inner).join(offsets, [*group, "_bucket"]).select(
        *df.columns, (F.col("_offset") + F.col("_inner")).cast("int").alias(out))


def concat_agg(col: Column | str, sep: str, distinct: bool = True) -> Column:
    """Sorted string aggregate; null when the group has no non-null value."""
    c = F.col(col) if isinstance(col, str) else col
    values = F.collect_set(c) if distinct else F.collect_list(c)
    arr = F.array_sort(values)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def join_interval(fact: DataFrame, log: DataFrame, key: str, at: str, start: str, end: str,
                  how: str = "left") -> DataFrame:
    """Point-in-time join: ``start <= at < end`` on an equal key; a null ``end`` is open.

    The equality on ``key`` makes this a hash or sort-merge join with a range
    residual, never a Cartesian product.
    """
    right = log.withColumnRenamed(key, "_ikey")
    cond = ((fact[key] == right["_ikey"]) & (right[start] <= fact[at])
            & (right[end].isNull() | (fact[at] < right[end])))
    return fact.join(right, cond, how).drop("_ikey")


def intervals(log: DataFrame, key: str, at: str, tiebreak: str, start: str = "valid_from",
              end: str = "valid_to") -> DataFrame:
    """Turn a change log into validity intervals ``[at, next at)`` per key, the last one open."""
    w = Window.partitionBy(key).orderBy(F.col(at), F.col(tiebreak))
    return log.withColumn(start, F.col(at)).withColumn(end, F.lead(at).over(w))


def anti(l: DataFrame, r: DataFrame, on) -> DataFrame:
    return l.join(r, on, "left_anti")


def broadcast_if_bounded(df: DataFrame, max_bytes: int = config.BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its rows hold at most ``max_bytes``, else leave it to a shuffle join.

    The dimension is checkpointed first (into the cluster's checkpoint
    folder) when one is configured, so measuring it and then joining it
    computes it once, and a lost executor re-reads it instead of recomputing
    its lineage. The size is that of the rows as JSON, names included, so wide rows count
    for more than narrow ones. The result is the same either way.
    """
    df = computed_once(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def left_join_spreading_nulls(fact: DataFrame, dim: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """Left join on ``key`` where many fact rows may have a null key.

    A null key never matches, yet a hash join would send every such row to
    the one partition that null hashes to. Null-key rows therefore get a
    deterministic salt from ``spread_by``, a full hash, and the join
    runs on (key, salt) with salt 0 on the dimension side: matches are
    exactly those of the plain join, and the unmatched rows spread evenly.
    """
    salt = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in spread_by]))
    left = fact.withColumn("_salt", F.coalesce(salt, F.lit(0).cast("long")))
    right = dim.withColumn("_salt", F.lit(0).cast("long"))
    return left.join(right, [key, "_salt"], "left").drop("_salt")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` checkpointed into the cluster's checkpoint folder, when one is configured.

    For a result that a plan reads twice: it is computed once and both reads
    use the stored copy, which also survives the loss of the executors that
    computed it. Without a checkpoint folder the plan is returned as it is.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
