"""Model retraining on analyst reviews while the feed is being scored."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearpulse.functions.aggregates import has_multiple_values
from gearpulse.functions.readings import CHANNELS
from gearpulse.ml.classifiers import random_forest, save_model, train_model
from gearpulse.ml.features import with_label
from gearpulse.ml.tuning import model_auroc
from gearpulse.operators.joins import lookup_join
from gearpulse.operators.labels import REVIEW_ORDER, get_latest_reviews
from gearpulse.operators.sampling import TEST, TRAIN, in_split, with_split
from gearpulse.schemas import CHANNELS_DDL, SAMPLE_KEY
from gearpulse.sources.increments import IncrementalTable, KeyedTable, numbered
from gearpulse.sources.outputs import OutputStore
from gearpulse.streaming.runtime import start_query
from gearpulse.streaming.scoring import LiveScoring
from gearpulse.workspace import (
    cached,
    materialize_and_measure,
    run_concurrently,
    create_small_df,
)

POLL_INTERVAL = "200 milliseconds"


class ModelVersions:
    """A model registry with a ``decisions`` table recording which versions were promoted.

    A model is saved before its decision is committed, so readers never load a partially written
    model. Each decision's increment name encodes its version, the checksum of the examples it was
    based on, and its outcome, so these can be looked up without a Spark job.
    """

    def __init__(self, outputs: OutputStore) -> None:
        self.outputs = outputs
        self.decisions = IncrementalTable(
            outputs,
            "decisions",
            "model_version int, n_reviewed_train bigint, n_holdout bigint, holdout_auroc double, "
            "incumbent_auroc double, is_promoted boolean",
        )
        self._loaded: tuple[int, PipelineModel] | None = None

    def last_checksum(self) -> str | None:
        """Return the checksum of the latest decision's examples, or None if there is no decision."""
        names = self.decisions.increments()
        return names[-1].split("-")[1] if names else None

    def consider(
        self,
        model: PipelineModel,
        checksum: str,
        split_sizes: tuple[int, int] = (0, 0),
        auroc: float | None = None,
        incumbent_auroc: float | None = None,
    ) -> None:
        """Promote ``model`` if it is the first version or exceeds the incumbent's holdout AUROC."""
        version = len(self.decisions.increments())
        is_promoted = version == 0 or auroc > incumbent_auroc
        if is_promoted:
            save_model(model, self.outputs, self._name(version))
        record = version, *split_sizes, auroc, incumbent_auroc, is_promoted
        decision_df = create_small_df(
            self.outputs.spark, [record], self.decisions.schema
        )
        outcome = "promoted" if is_promoted else "rejected"
        self.decisions.add(f"{numbered(version)}-{checksum}-{outcome}", decision_df)
        if is_promoted:
            self._loaded = version, model

    def current(self) -> tuple[int, PipelineModel]:
        """Return the latest promoted version and its model."""
        names = self.decisions.increments()
        version = max(i for i, name in enumerate(names) if name.endswith("promoted"))
        loaded = self._loaded
        if loaded is None or loaded[0] < version:
            loaded = version, PipelineModel.load(self.outputs.path(self._name(version)))
            self._loaded = loaded
        return loaded

    @staticmethod
    def _name(version: int) -> str:
        return f"models/{numbered(version)}"


class ReviewedExamples:
    """The latest review of each reviewed reading, plus its channels once the reading has arrived.

    Channels are copied from ``scored_table`` once per reading. An unmatched review is retried only
    against increments scored since the previous lookup.
    """

    def __init__(self, outputs: OutputStore, scored_table: IncrementalTable) -> None:
        self._scored = scored_table
        self._channels = IncrementalTable(
            outputs, "reviewed_readings", f"reading_id bigint, {CHANNELS_DDL}"
        )
        self._verdicts = KeyedTable(
            outputs,
            "verdicts",
            "reading_id bigint, reviewed_at timestamp_ntz, review_id bigint, reading_type string, "
            "merge_no bigint",
            keys=["reading_id"],
        )

    def add_reviews(self, reviews_df: DataFrame) -> None:
        """Merge reviews, tolerating duplicates and out-of-order delivery."""
        merge_no = F.lit(self._verdicts.version() + 1).cast("bigint")
        latest_df = get_latest_reviews(reviews_df).withColumn("merge_no", merge_no)
        self._verdicts.merge_newer(latest_df, REVIEW_ORDER)

    def catch_up(self) -> bool:
        """Backfill channels for unmatched reviews; return whether any reviews or readings were new.

        Each increment name records the last review merge and the number of scored increments that
        it covers.
        """
        scored_names = self._scored.increments()
        channel_names = self._channels.increments()
        offsets = self._verdicts.version(), len(scored_names)
        last_merge, n_scanned = (
            map(int, channel_names[-1].split("-")) if channel_names else (-1, 0)
        )
        if offsets[0] < 0 or not scored_names or offsets == (last_merge, n_scanned):
            return False
        pending_df = self._verdicts.read().join(
            self._channels.read(), "reading_id", "left_anti"
        )
        is_new = F.col("merge_no") > last_merge
        pending_df, n_new = materialize_and_measure(
            pending_df.dropna(), F.count_if(is_new)
        )
        matched_df = self._look_up(pending_df, scored_names[n_scanned:])
        if n_new and n_scanned:
            matched_df = matched_df.union(
                self._look_up(pending_df.filter(is_new), scored_names[:n_scanned])
            )
        self._channels.add("-".join(map(numbered, offsets)), matched_df)
        return True

    def read(self) -> DataFrame:
        """Return channels, ``label`` and ``split`` for readings whose latest review has a label."""
        labels_df = with_label(self._verdicts.read().dropna(subset="reading_type"))
        labelled_df = self._channels.read().join(
            labels_df.select("reading_id", "label"), "reading_id"
        )
        return with_split(labelled_df, ["reading_id"])

    def _look_up(self, reviews_df: DataFrame, increments: list[str]) -> DataFrame:
        readings_df = self._scored.read(increments).select("reading_id", *CHANNELS)
        return lookup_join(
            readings_df, reviews_df.select("reading_id"), ["reading_id"], "inner"
        )


class ChampionChallengerLoop:
    """Scores the feed with the best model so far and trains a challenger when the examples change.

    Version 0 is trained on the labelled ``samples``. A challenger is also trained on 80% of the
    reviewed readings. The remaining 20% is the holdout for comparing challenger and incumbent. It
    is selected by id, so no version is ever trained on it. Retraining is skipped unless the holdout
    contains both classes. Scoring and retraining are separate queries: scoring never blocks on
    training, and picks up a promoted model in its next batch.
    """

    def __init__(self, outputs: OutputStore, samples: DataFrame) -> None:
        self.outputs = outputs
        self.samples = with_label(samples)
        self.versions = ModelVersions(outputs)
        self.scoring = LiveScoring(outputs, self.versions.current)
        self.examples = ReviewedExamples(outputs, self.scoring.predictions)
        self._one_writer = threading.Lock()
        self._may_have_changed = True

    def start(
        self, feed_df: DataFrame, reviews_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start scoring and retraining; a review that arrives before its reading is applied later."""
        if self.versions.last_checksum() is None:
            initial_model = train_model(self.samples, SAMPLE_KEY, random_forest())
            self.versions.consider(initial_model, "samples")
        labels_df = reviews_df.drop("review_note")
        return [
            *self.scoring.start(feed_df, interval),
            start_query(labels_df, self._learn, self.outputs, "retraining", interval),
        ]

    def run(
        self, feed_df: DataFrame, reviews_df: DataFrame, expect_more: Callable[[], bool]
    ) -> None:
        """Run both queries until all available input is processed and no more is expected."""
        queries = self.start(feed_df, reviews_df, POLL_INTERVAL)
        try:
            while True:
                for query in queries:
                    query.processAllAvailable()
                with self._one_writer:
                    self._challenge_if_changed()
                if not expect_more():
                    return
        finally:
            for query in queries:
                query.stop()

    def predictions(self) -> DataFrame:
        """Return each scored reading with its model version and that version's promotion metrics."""
        metrics_df = self.versions.decisions.read().drop("is_promoted")
        scored_df = self.scoring.predictions.read().drop(*CHANNELS)
        joined_df = lookup_join(scored_df, metrics_df, ["model_version"])
        return joined_df.select(*scored_df.columns, *metrics_df.columns[1:])

    def _learn(self, reviews_df: DataFrame, _batch_id: int) -> None:
        with self._one_writer:
            self.examples.add_reviews(reviews_df)
            self._challenge_if_changed()

    def _challenge_if_changed(self) -> None:
        # After a restart the examples may be newer than the last decision, so always check once.
        if not (self.examples.catch_up() or self._may_have_changed):
            return
        self._may_have_changed = False
        with cached(self.examples.read()) as examples_df:
            checksum, holdout_has_both_classes, *split_sizes = examples_df.agg(
                F.hex(F.bit_xor(F.xxhash64("reading_id", "label"))),
                has_multiple_values(F.when(in_split(TEST), F.col("label"))),
                F.count_if(in_split(TRAIN)),
                F.count_if(in_split(TEST)),
            ).first()
            if (
                not holdout_has_both_classes
                or checksum == self.versions.last_checksum()
            ):
                return
            challenger = self._train_with(
                examples_df.filter(in_split(TRAIN)), split_sizes[0]
            )
            holdout_df, (_, incumbent) = (
                examples_df.filter(in_split(TEST)),
                self.versions.current(),
            )
            evaluate = partial(model_auroc, rows=holdout_df)
            aurocs = run_concurrently(
                self.outputs.spark, evaluate, [challenger, incumbent]
            )
        self.versions.consider(challenger, checksum, split_sizes, *aurocs)

    @cached_property
    def _n_samples(self) -> int:
        return self.samples.count()

    def _train_with(self, reviewed_df: DataFrame, n_reviewed: int) -> PipelineModel:
        """Train a challenger, upweighting the scarce reviews to match the samples' total weight."""
        weight = max(1.0, self._n_samples / max(n_reviewed, 1))
        train_df = self.samples.withColumn("weight", F.lit(1.0)).unionByName(
            reviewed_df.withColumn("weight", F.lit(weight)), allowMissingColumns=True
        )
        estimator = random_forest().setWeightCol("weight")
        return train_model(
            train_df, [*SAMPLE_KEY, "reading_id"], estimator, also_needs=["weight"]
        )
