"""Tests for source mixing: weighted targets, per-source caps and sampling accuracy."""

import math
from collections import Counter

import pytest

from gearpulse.llm import jobs
from gearpulse.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.compare import to_pandas, get_physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 700, "z": 0, "é": 290, None: 1000}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    mix_plan = plan_mix(
        create_documents_df(spark, rows, SCHEMA), jobs.default_mix_config()
    )
    targets = dict(mix_plan.select("source", "target").collect())
    assert targets == pytest.approx({"B": 20, "a": 1200, "z": 0, "é": 580, None: 1200})


def test_assigns_weights_round_robin_across_many_sources(spark):
    names = [*sorted(f"{'aZé🙂ｚ'[n % 5]}{n}" for n in range(2999)), None]
    docs = create_documents_df(
        spark, [(n, "two words", name) for n, name in enumerate(names)], SCHEMA
    )
    mix_plan = plan_mix(docs, MixConfig(round_robin_weights(3, 1, 2)))
    targets = dict(mix_plan.select("source", "target").collect())
    assert [targets[name] for name in names] == pytest.approx([3, 1, 2] * 1000)


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_excludes_source_with_invalid_weight(spark, weight):
    docs = create_documents_df(
        spark, [(1, "two words", "a"), (2, "two words", "b")], SCHEMA
    )
    mix_plan = plan_mix(docs, MixConfig(weights_by_name({"a": weight, "b": 1})))
    assert dict(mix_plan.select("source", "copies").collect()) == {"a": 0, "b": 2}


def test_sampling_rates_are_stochastically_rounded_to_copy_counts(spark):
    rows = [(n, "two words", "abc"[n % 3]) for n in range(6000)]
    docs = create_documents_df(spark, rows, SCHEMA)
    config = MixConfig(weights_by_name({"a": 9, "b": 1}))
    mix_plan = to_pandas(plan_mix(docs, config))
    for source, rate in {"a": 2.7, "b": 0.3, "c": 0}.items():
        copies = mix_plan.copies[mix_plan.source == source]
        assert set(copies) == {math.floor(rate), math.ceil(rate)}
        assert copies.mean() == pytest.approx(rate, abs=0.04)
    copy_counts = Counter(to_pandas(mix_sources(docs.repartition(5), config)).doc_id)
    assert copy_counts == +Counter(dict(zip(mix_plan.doc_id, mix_plan.copies)))


def test_edge_case_documents_are_sized_and_upsampled_unchanged(spark):
    rows = [
        (*row, [None, "", "web"][i % 3])
        for i, row in enumerate(make_edge_case_documents())
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows, SCHEMA))
    two_epoch_config = MixConfig(weights_by_name({}, default=1), budget=5, max_epochs=2)
    mix_plan = plan_mix(docs, two_epoch_config)
    assert all(row.size == len(split_words(row.text)) for row in mix_plan.collect())
    assert_columns_preserved(mix_plan, "size", "rate")
    mixed_df = mix_sources(docs, two_epoch_config)
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(rows * 2)
    assert_columns_preserved(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "web")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert (
        mix_sources(
            create_documents_df(spark, rows, SCHEMA), jobs.default_mix_config()
        ).collect()
        == []
    )


def test_job_meets_targets_within_sampling_error(spark, data_dir):
    result = jobs.source_mix(spark, data_dir)
    assert "Python" not in get_physical_plan(result)
    rows = to_pandas(result)
    assert rows.doc_id.is_unique and (rows.taken <= 2 * rows["size"]).all()
    assert rows.groupby("source").target.first().sum() == pytest.approx(
        1.5 * rows["size"].sum()
    )
    for _, source_rows in rows.groupby("source"):
        max_stddev = math.sqrt((source_rows["size"] ** 2).sum()) / 2
        assert (
            abs(source_rows.taken.sum() - source_rows.target.iloc[0]) <= 4 * max_stddev
        )
