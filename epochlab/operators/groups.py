"""Skew-resistant per-group aggregates, rankings and running sums.

A window partitioned by trip, file or subject sends the whole group to one task. These helpers
compute the same results using partial aggregates, or windows over bounded blocks of a group.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlab import storage

# Order-dependent operations run on blocks of 2**16 frames (36 minutes of driving).
BLOCK_BITS = 16

# Row replication limits: the maximum copies generated without a shuffle, and per chunk.
_MAX_COPIES_WITHOUT_SHUFFLE = 16
_COPIES_PER_CHUNK = 1 << 14


def get_block_index(frame: Column | str) -> Column:
    return F.shiftright(frame, BLOCK_BITS)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_tables_with_source(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, adding each table's key as the column ``name``."""
    return union_tables(
        df.withColumn(name, F.lit(source)) for source, df in tables.items()
    )


def get_target_parallelism(rows: DataFrame) -> int:
    """Return a task count that uses all cores, including those a cluster has yet to allocate."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if storage.is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_parallelism(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small DataFrame across all cores before an expensive operation.

    Adaptive query execution (AQE) only considers byte size and would coalesce it into few tasks.
    """
    return rows.repartition(get_target_parallelism(rows), *keys)


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for joins where both sides grow with the number of frames.

    The planner estimates a stored table from its compressed size, and lines read from files from
    the file listing. It can therefore mistake millions of rows for a table it should broadcast.
    """
    return rows.hint("merge")


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, at this point in the plan.

    The optimizer inlines a plain expression into every filter on it, including null checks inferred
    from joins, and pushes those down to the scan. Wrapping it in a generator prevents this.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def split_into_batches(rows: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into disjoint batches by row hash, regardless of keys or time order."""
    batch_id = F.pmod(F.xxhash64(*rows.columns), num_batches)
    return [rows.filter(batch_id == i) for i in range(num_batches)]


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows to a lookup table with one row per key, using null-safe equality.

    Use this wherever a join key may be skewed. A plain join reuses the partitioning from the
    aggregation of ``lookup``, which AQE cannot split. Null-safe keys give each side its own
    shuffle, which AQE can split, and leave later steps free to partition more finely.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are non-null and in ``lookup``. Keys may repeat on either side."""
    non_null_rows = rows.dropna(subset=list(keys))
    return skew_safe_join(
        non_null_rows, lookup.select(*keys).distinct(), keys, "left_semi"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates of each group to its rows."""
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_safe_join(rows, aggregated, keys, "inner")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), Spark
    applies the limit in every task, so large groups are pruned before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def with_running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    block: str,
    order: Column | str,
) -> DataFrame:
    """Add a per-group running sum of ``value`` that includes the current row and its ties.

    Rows are sorted by the column ``block``, then by ``order``. Blocks are summed independently, so
    the group-wide window only processes one total per block. Keys and blocks must not be null.
    """
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(*keys, block)
        .agg(F.sum(value).alias("_total"))
        .select(*keys, block, F.sum("_total").over(preceding_blocks).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    return (
        rows.withColumn(
            name, F.sum(value).over(Window.partitionBy(*keys, block).orderBy(order))
        )
        .join(block_offsets, [*keys, block], "left")
        .select(
            *rows.columns, (F.col(name) + F.coalesce("_carried", F.lit(0))).alias(name)
        )
    )


def replicate_rows(rows: DataFrame, index_col: str | None = None) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, and drop that column.

    Rows with many copies are first split into chunks and repartitioned across all tasks. If given,
    ``index_col`` names a new column holding the zero-based index of each copy.
    """
    copies = F.col("copies")
    first_copy = F.col("_first_copy")
    low_fanout = rows.filter(copies <= _MAX_COPIES_WITHOUT_SHUFFLE).withColumn(
        "_first_copy", F.lit(0)
    )
    high_fanout = rows.filter(copies > _MAX_COPIES_WITHOUT_SHUFFLE).withColumn(
        "_first_copy",
        F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    last_copy = F.least(first_copy + _COPIES_PER_CHUNK, copies) - 1
    return (
        low_fanout.unionByName(repartition_for_parallelism(high_fanout))
        .withColumn(index_col or "_copy", F.explode(F.sequence(first_copy, last_copy)))
        .drop("copies", "_first_copy", "_copy")
    )
