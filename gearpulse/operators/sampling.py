"""Seeded shuffles, train/test splits and folds that are independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED, random_bits, random_uniform
from gearpulse.operators.ordering import group_sum, running_sum, with_running_aggregates

TRAIN = "train"
TEST = "test"
TEST_FRACTION = 0.2
N_FOLDS = 3


def shuffle_randomly(
    rows: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly repartition the rows and reorder each partition, e.g. before writing.

    Unlike a global sort, this needs no sampling pass over the input.
    """
    repartitioned_df = rows.repartition(random_bits(key_cols, "deal", seed))
    return repartitioned_df.sortWithinPartitions(random_bits(key_cols, "shuffle", seed))


def with_random_position(
    rows: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``row_position``, a 1-based row number in random order, to a stored table."""
    numbered_df = with_running_aggregates(
        rows.withColumn("_draw", random_bits(key_cols, "shuffle", seed)),
        group=[],
        order=["_draw", *key_cols],
        columns={"row_position": running_sum(F.lit(1))},
        is_stored=True,
    )
    return numbered_df.select("row_position", *rows.columns)


def with_split(
    rows: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` (train or test). Assignments are stable when other rows are added or removed."""
    is_test = random_uniform(key_cols, "split", seed) < test_fraction
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def in_split(split_name: str) -> Column:
    """Return a predicate matching rows in the given split."""
    return F.col("split") == split_name


def count_by_split(rows: DataFrame) -> DataFrame:
    """Count the rows in each split."""
    return rows.groupBy("split").agg(F.count("*").alias("n"))


def with_fold(
    rows: DataFrame,
    key_cols: Sequence[str],
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random 0-based ``fold`` to each row, independent of other rows and of its split."""
    return rows.withColumn(
        "fold", F.pmod(random_bits(key_cols, "fold", seed), n_folds).cast("int")
    )


def with_group_fold(
    rows: DataFrame, group_col: str, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign one ``fold`` per ``group_col`` value, balancing the number of groups across folds.

    Groups are ranked by a seeded hash. Only the hashes at fold boundaries are collected to the
    driver, so rows are assigned by comparison without a join.
    """
    group_hash = random_bits([group_col], "group fold", seed)
    ranked_df = with_running_aggregates(
        rows.select(group_hash.alias("draw")).distinct(),
        group=[],
        order=["draw"],
        columns={"place": running_sum(F.lit(1)), "n_keys": group_sum(F.lit(1))},
    )
    fold = F.expr(f"(place - 1) * {n_folds:d} div n_keys")
    lower_bounds = sorted(
        bound for _, bound in ranked_df.groupBy(fold).agg(F.min("draw")).collect()
    )
    bound_indicators = [(group_hash >= bound).cast("int") for bound in lower_bounds[1:]]
    return rows.withColumn("fold", sum(bound_indicators, F.lit(0)))
