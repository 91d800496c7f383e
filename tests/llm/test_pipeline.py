"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    run_query,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_drops_injected_rows_at_expected_stage_and_keeps_clean_documents(
    spark, small_dir, tmp_path
):
    clean_rows = run_query(
        small_dir, "FROM documents WHERE n_chars > 500 ORDER BY n_chars DESC"
    )
    _, longest_text, lang, *_ = clean_rows[0]
    reversed_text = " ".join(reversed(longest_text.split()))
    injected_rows = {
        "language_id": [(9001, None), (9002, ""), (9003, "12 34 !"), (None, None)],
        "exact_dedup": [
            (9004, longest_text.replace(" ", "\n")),
            (None, longest_text),
            (9006, reversed_text),
        ],
        "near_dedup": [
            (9005, f"{longest_text} the end"),
            (9007, f"{longest_text} " * 20),
        ],
        "stays": [(9006, reversed_text)],
    }
    rows = clean_rows + [
        (*row, lang, None, None) for cases in injected_rows.values() for row in cases
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows, SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    def count_stage_ids(stage):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        assert stage_df.dtypes == docs.dtypes
        return Counter(row.doc_id for row in stage_df.select("doc_id").collect())

    input_ids = Counter(row[0] for row in rows)
    clean_ids = Counter(row[0] for row in clean_rows)
    for stage in ("language_id", "exact_dedup", "near_dedup"):
        output_ids = count_stage_ids(stage)
        assert output_ids <= input_ids
        assert input_ids - output_ids - clean_ids == Counter(
            doc_id for doc_id, _ in injected_rows[stage]
        )
        input_ids = output_ids
    assert clean_ids <= count_stage_ids(
        "language_id"
    ) and input_ids.total() > 0.8 * len(clean_rows)

    mixed_ids = count_stage_ids("mix")
    assert set(mixed_ids) <= set(input_ids) and set(mixed_ids.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in tokens.filter("n_tokens > 0").collect())
        == mixed_ids
    )
    assert_columns_preserved(tokens)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
