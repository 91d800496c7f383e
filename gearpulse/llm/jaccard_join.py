"""An exact Jaccard self-join on word shingles, with set-relation skipping.

Identical sets are deduplicated, then partitioned into bounded-size blocks that tend to co-locate
similar sets. A set probes a block's ``SkipIndex`` only if the block contains one of its prefix
tokens and passes the size and position filters. Each probe returns a match count and just enough
links to connect its matches, so the full list of pairs in a near-duplicate cluster is never
materialized.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearpulse.llm.arrays import list_array, sorted_distinct
from gearpulse.llm.columns import KEY, document_key, pack, unpack
from gearpulse.llm.components import connected_components
from gearpulse.llm.execution import (
    ScratchSpace,
    set_default_arrow_batch_size,
    skew_join,
)
from gearpulse.llm.shingles import sort_tokens_by_frequency, build_candidate_sets
from gearpulse.llm.skip_index import SkipIndex

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_TOKENS = 200_000

# Probe tokens per task, as a multiple of the block size; larger inputs are split into batches.
PROBE_BATCH_FACTOR = 4


def find_jaccard_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    count_links: bool = True,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_size`` words, lowercased
    (ASCII only) and compared by 64-bit hash; a shorter text is a single shingle. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``n_links`` (the exact number of other directly linked rows).

    Counting links requires evaluating every pair of distinct near-duplicates. With
    ``count_links=False``, ``n_links`` is omitted and already connected sets are not compared again,
    giving the same components at a cost linear in their size.

    A null or blank text has an empty set and no links. Rows are counted separately regardless of
    id, so duplicate rows link to each other; ``component_id`` is null only if all ids in the
    component are null. Texts may have any length, other columns are ignored, and empty input
    returns an empty result. ``block_tokens`` only affects how the work is partitioned.
    """
    groups = _assign_groups(docs, threshold, shingle_size, count_links, block_tokens)
    component_id = F.col("leader.doc_id").alias("component_id")
    return groups.select(
        "doc_id", "n_shingles", component_id, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`find_jaccard_groups`.

    Kept rows are unchanged. Null ids sort last and ties are broken by a hash of the text. Rows with
    the same id and text are deduplicated, even if the text is blank.
    """
    groups = _assign_groups(docs, threshold, shingle_size, False, BLOCK_TOKENS)
    canonical_keys = (
        groups.filter("id = leader.id AND variant = leader.variant")
        .select(*KEY)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    deduplicated = (
        pack(docs, *document_key()).withColumn("place", row_number).filter("place = 1")
    )
    return unpack(deduplicated.join(canonical_keys, list(KEY), "left_semi"))


def _assign_groups(
    docs: DataFrame,
    threshold: float,
    shingle_size: int,
    count_links: bool,
    block_tokens: int,
) -> DataFrame:
    """Return each row's id, key, ``n_shingles``, group ``leader`` and, if counted, ``n_links``."""
    if not (0 < threshold <= 1 and shingle_size >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and words at least 1."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    set_default_arrow_batch_size(docs.sparkSession)
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = build_candidate_sets(
            docs, shingle_size, threshold_ratio, scratch
        ).withColumn("own", F.struct(*KEY, "doc_id"))
        candidates = rows.filter(F.isnotnull("digest"))
        sets = scratch.store(
            candidates.groupBy("digest")
            .agg(
                F.min("own").alias("leader"),
                F.count("*").alias("copies"),
                F.first("n_shingles").alias("size"),
                F.first("tokens").alias("tokens"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        block_join = _BlockJoin(
            sort_tokens_by_frequency(sets, threshold_ratio, scratch),
            threshold_ratio,
            block_tokens,
            scratch,
        )
        components = (
            block_join.counted_components() if count_links else block_join.components()
        )
        digest_results = scratch.store(
            _compute_digest_results(
                sets.drop("tokens").join(components, "set_id", "left")
            )
        )

        singletons = rows.filter(F.isnull("digest"))
        singletons = singletons.withColumns(
            {"leader": F.col("own"), "n_links": F.lit(0)}
        )
        groups = candidates.join(digest_results, "digest").unionByName(singletons)
        return scratch.result(
            groups.select("doc_id", *KEY, "n_shingles", "leader", "n_links")
        )


def _compute_digest_results(sets: DataFrame) -> DataFrame:
    """Compute the component's canonical row and the per-row link count for each digest."""
    sets_with_root = sets.withColumn("root", F.coalesce("root", "set_id"))
    canonical_rows = sets_with_root.groupBy("root").agg(F.min("leader").alias("leader"))
    n_links = (F.zeroifnull("n_matches") + F.col("copies") - 1).alias("n_links")
    return skew_join(
        sets_with_root.select("digest", "root", n_links), canonical_rows, "root"
    ).drop("root")


class _BlockJoin:
    """Block-partitioned similarity self-join over sets with frequency-sorted tokens.

    Both public methods return ``set_id``, the component ``root`` and ``n_matches`` for each set
    that links to another set.
    """

    def __init__(
        self,
        sorted_sets: DataFrame,
        threshold: Fraction,
        block_tokens: int,
        scratch: ScratchSpace,
    ) -> None:
        self._threshold = threshold
        self._block_tokens = block_tokens
        self._scratch = scratch
        self._sets = scratch.store(self._in_blocks(sorted_sets))
        scratch.discard(sorted_sets)
        self._postings = _prefix_postings(self._sets, threshold)
        size_bounds = F.min("size").alias("min_size"), F.max("reach").alias("max_reach")
        self._homes = scratch.store(
            self._postings.groupBy("token", "block").agg(*size_bounds)
        )

    def counted_components(self) -> DataFrame:
        """Probe all candidate blocks to find components and count matching rows of other sets."""
        probe_results = self._answers(self._visits(self._postings, self._homes))
        counts = probe_results.groupBy("set_id").agg(
            F.sum("n_matches").alias("n_matches")
        )
        return self._connect(self._links(probe_results)).join(counts, "set_id")

    def components(self) -> DataFrame:
        """Find connected components, skipping probes that cannot merge any.

        Each set first probes its own block and, for each prefix token, the block with the smallest
        set indexed under it. This covers all tokens that occur in at most two blocks. For each
        remaining token, the sets outside its largest component then probe all its blocks. If two
        matching sets are not yet connected, at least one is outside that component, so no link
        between components is missed.
        """
        multi_block_tokens = self._scratch.store(
            self._homes.groupBy("token")
            .agg(
                F.min(F.struct("min_size", "block")).alias("first"),
                F.max("max_reach").alias("max_reach"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
            .select("token", "first.*", "max_reach", "n")
        )
        local_probes = self._sets.select("set_id", "weight", "block")
        probe_results = self._answers(
            self._visits(self._postings, multi_block_tokens).union(local_probes)
        )
        roots = self._connect(self._links(probe_results))
        unresolved_postings = self._strays(multi_block_tokens.filter("n > 2"), roots)
        if unresolved_postings.count():
            probe_results = self._answers(
                self._visits(unresolved_postings, self._homes)
            )
            roots = self._connect(self._links(probe_results).union(roots))
        return roots.withColumn("n_matches", F.lit(None).cast("long"))

    def _in_blocks(self, sorted_sets: DataFrame) -> DataFrame:
        """Assign blocks, co-locating sets with the same minimum hash (``family``) if they fit."""
        sets = sorted_sets.withColumns(
            {"family": F.array_min("tokens"), "weight": F.size("tokens")}
        )
        family_sizes = self._scratch.store(
            sets.groupBy("family").agg(F.sum("weight").alias("total"))
        )
        n_blocks = math.ceil(
            (family_sizes.agg(F.sum("total")).first()[0] or 1) / self._block_tokens
        )
        salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("total") / self._block_tokens))
        block = F.pmod(F.pmod(F.xxhash64("family"), n_blocks) + salt, n_blocks)
        return (
            sets.join(family_sizes, "family").withColumn("block", block).drop("total")
        )

    def _strays(self, tokens: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the postings for ``tokens`` that are outside their token's largest component."""
        postings_with_root = self._scratch.store(
            _join_candidate_blocks(self._postings, tokens)
            .join(roots, "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id"))
        )
        component_sizes = postings_with_root.groupBy("token", "root").count()
        largest = component_sizes.groupBy("token").agg(
            F.max(F.struct("count", "root")).alias("largest")
        )
        unresolved_postings = skew_join(postings_with_root, largest, "token").filter(
            "root != largest.root"
        )
        return self._scratch.store(unresolved_postings.select(*self._postings.columns))

    @staticmethod
    def _visits(postings: DataFrame, token_blocks: DataFrame) -> DataFrame:
        return _join_candidate_blocks(postings, token_blocks).select(
            "set_id", "weight", "block"
        )

    def _answers(self, probes: DataFrame) -> DataFrame:
        """Run the probes against their blocks, replicating each block once per probe batch."""
        probes = self._scratch.store(probes.distinct())
        n_batches = F.ceil(F.sum("weight") / (PROBE_BATCH_FACTOR * self._block_tokens))
        batch_counts = self._scratch.store(
            probes.groupBy("block").agg(n_batches.alias("n_shifts"))
        )
        columns = ("block", "set_id", "family", "size", "copies", "tokens")
        batch_ids = F.explode(F.sequence(F.lit(0), F.col("n_shifts") - 1)).alias(
            "shift"
        )
        build_side = self._sets.join(batch_counts, "block").select(
            *columns, batch_ids, F.lit(True).alias("resident")
        )
        probe_side = (
            probes.join(batch_counts, "block")
            .join(self._sets.drop("block"), "set_id")
            .select(*columns, F.pmod(F.hash("set_id"), "n_shifts"), F.lit(False))
        )
        threshold = self._threshold
        return self._scratch.store(
            build_side.union(probe_side)
            .groupBy("block", "shift")
            .applyInArrow(
                lambda table: _probe_block(table, threshold),
                "set_id long, n_matches long, partners array<long>",
            )
        )

    @staticmethod
    def _links(probe_results: DataFrame) -> DataFrame:
        return probe_results.select("set_id", F.explode("partners"))

    def _connect(self, links: DataFrame) -> DataFrame:
        return connected_components(links, self._scratch).toDF("set_id", "root")


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per set and prefix token, with its position filter bound ``reach``.

    ``reach`` is the size of the largest set that can still match if no earlier token is shared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix = F.posexplode(F.slice("tokens", 1, F.col("prefix_length"))).alias(
        "place", "token"
    )
    max_match_size = F.expr(
        f"bigint(weight - place) * {numerator + denominator} div {numerator} - size"
    )
    postings = sets.select("set_id", "weight", "size", "block", prefix)
    return postings.withColumn("reach", max_match_size).drop("place")


def _join_candidate_blocks(postings: DataFrame, token_blocks: DataFrame) -> DataFrame:
    """Join postings to blocks on token, keeping pairs that satisfy each other's size bounds."""
    joined = postings.drop("block").join(token_blocks, "token")
    return joined.filter("min_size <= reach AND size <= max_reach")


def _probe_block(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each probe's count of other matching rows and one set per cluster it matches so far."""
    is_build_side = table["resident"].to_numpy()
    build_side = table.filter(is_build_side)
    probe_side = table.filter(~is_build_side).sort_by(
        [("family", "ascending"), ("size", "ascending")]
    )
    ids, sizes, copies = (
        build_side[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    token_lists = build_side["tokens"].combine_chunks()
    lengths = token_lists.value_lengths().to_numpy()
    index = SkipIndex(token_lists.flatten().to_numpy(), lengths, sizes, threshold)

    probe_tokens = (tokens.values.to_numpy() for tokens in probe_side["tokens"])
    cluster_ids = np.arange(len(ids))
    n_matches = []
    representatives = []
    probe_results = index.answer_all(zip(probe_tokens, probe_side["size"].to_pylist()))
    for probe_id, matches in zip(probe_side["set_id"].to_pylist(), probe_results):
        matched_clusters = sorted_distinct(cluster_ids[matches])
        if len(matched_clusters) > 1:
            cluster_ids[np.isin(cluster_ids, matched_clusters)] = matched_clusters[0]
        n_matches.append(copies[matches] @ (ids[matches] != probe_id))
        representatives.append(ids[matched_clusters])
    columns = [
        probe_side["set_id"],
        pa.array(n_matches, pa.int64()),
        list_array(representatives),
    ]
    return pa.table(columns, ["set_id", "n_matches", "partners"])
