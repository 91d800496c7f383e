"""Exact deduplication with separate handling of heavy hitters, using only DataFrame operations.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
empty. Misra-Gries summaries identify candidate heavy-hitter digests, which are verified with exact
counts. The canonical row of each confirmed heavy hitter is broadcast, so its duplicates are
resolved without a shuffle. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.llm.columns import pack, collapse_whitespace, unpack
from gearpulse.llm.execution import skew_join
from gearpulse.workspace import materialize, materialize_and_measure

NUM_COUNTERS = 1000

# Ratio of tracked to reported counters per partition, since the sketch evicts half at a time.
HEADROOM = 8


def find_exact_duplicate_groups(
    docs: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Map each row to the canonical row of its exact-duplicate group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. The row with the smallest ``doc_id`` is kept, with nulls last. On ties, such as
    fully duplicated rows, exactly one is kept. Other columns are ignored, and empty input returns
    an empty result. At most ``num_counters`` canonical rows are broadcast.
    """
    digests, n_rows = _materialize_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitter_groups(digests, n_rows, num_counters))
    long_tail = digests.join(heavy_hitters, "digest", "left_anti")
    resolved = digests.join(heavy_hitters, "digest").unionByName(
        skew_join(long_tail, _select_canonical_rows(long_tail), "digest")
    )
    return resolved.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Keep one full row per distinct text, chosen as in :func:`find_exact_duplicate_groups`."""
    heavy_hitters = F.broadcast(
        find_heavy_hitter_groups(*_materialize_digests(docs), num_counters)
    )
    doc_id = F.col("row.doc_id")
    candidates = (
        pack(docs, _text_digest())
        .join(heavy_hitters, "digest", "left")
        .filter(F.isnull("winner") | doc_id.eqNullSafe(F.col("winner.doc_id")))
    )
    # Spark also applies this window group limit per input partition, before shuffling the texts.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(
            doc_id.asc_nulls_last(), F.hash("row.text")
        )
    )
    return unpack(candidates.withColumn("place", row_number).filter("place = 1"))


def find_heavy_hitter_groups(
    digests: DataFrame, n_rows: int, num_counters: int
) -> DataFrame:
    """Return the canonical row and size of each group larger than ``n_rows / (num_counters + 1)``.

    The summary uses a 64-bit hash of each digest; a collision only adds a candidate to verify.
    """
    digest_hash = F.xxhash64("digest")
    summary = misra_gries(digests.select(digest_hash.alias("digest")), num_counters)
    candidates = F.broadcast(
        materialize(summary.select(F.col("digest").alias("short")))
    )
    candidate_groups = _select_canonical_rows(
        digests.join(candidates, digest_hash == F.col("short"), "left_semi")
    )
    return materialize(
        candidate_groups.filter(F.col("group_size") * (num_counters + 1) > n_rows)
    )


def misra_gries(digests: DataFrame, num_counters: int) -> DataFrame:
    """Summarize an integer ``digest`` column as at most ``num_counters`` (digest, count) rows.

    Each partition streams its rows through a fixed number of counters, so only summaries are
    shuffled. They are merged as in Agarwal et al. (2012): sum the counters, then subtract the
    largest count outside the top ``num_counters``. Counts are underestimated by at most
    ``1 / (num_counters + 1)`` of all rows, so every digest above that frequency is included.
    """
    summaries = _summarize_partitions(digests, num_counters)
    merged = summaries.groupBy(F.col("digest").alias("item")).agg(
        F.sum("count").alias("count")
    )
    top_k = F.sort_array(F.collect_list(F.struct("count", "item")), asc=False).alias(
        "largest"
    )
    return _decrement_counters(
        merged.orderBy(F.desc("count")).limit(num_counters + 1).agg(top_k), num_counters
    )


def _summarize_partitions(digests: DataFrame, num_counters: int) -> DataFrame:
    """Build a Misra-Gries summary of each partition.

    Spark's ``approx_top_k`` uses Misra-Gries counters but adds the decrements back to its
    estimates. Each decrement applies to many counters, so subtracting an equal share of the rows
    not covered by the top counters is enough to restore lower bounds.
    """
    top_k = F.expr(
        f"approx_top_k(digest, {num_counters + 1}, {HEADROOM * (num_counters + 1)})"
    )
    top_k_total = F.aggregate(
        "largest.count", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    sketches = digests.groupBy(F.spark_partition_id()).agg(
        top_k.alias("largest"), F.count("*").alias("n_rows")
    )
    return _decrement_counters(
        sketches,
        num_counters,
        F.floor((F.col("n_rows") - top_k_total) / (num_counters + 1)),
    )


def _decrement_counters(
    summaries: DataFrame, num_counters: int, min_decrement: Column | int = 0
) -> DataFrame:
    """Decrement each descending ``largest`` array by its first count beyond ``num_counters``."""
    decrement = F.greatest(
        F.get("largest.count", num_counters), F.lit(min_decrement)
    ).alias("step")
    return (
        summaries.select(decrement, "largest")
        .select("step", F.inline("largest"))
        .select(
            F.col("item").alias("digest"),
            (F.col("count") - F.col("step")).alias("count"),
        )
        .filter(F.col("count") > 0)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(collapse_whitespace(), 256)).alias("digest")


def _materialize_digests(docs: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the digests, making ``row_no`` a stable tie-breaker across passes."""
    digests = docs.select(
        "doc_id", _text_digest(), F.monotonically_increasing_id().alias("row_no")
    )
    return materialize_and_measure(digests, F.count("*"))


def _select_canonical_rows(digests: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_no")
    return digests.groupBy("digest").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
