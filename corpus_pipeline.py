"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the ``documents`` schema. Every stage processes texts without truncation,
passes through extra columns regardless of name, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearpulse.llm.exact_dedup import drop_exact_duplicates
from gearpulse.llm.jaccard_join import drop_near_duplicates
from gearpulse.llm.jobs import (
    default_mix_config,
    load_default_vocabulary,
    tokenize_documents,
)
from gearpulse.llm.language_id import fit_language_model, filter_identified_languages
from gearpulse.llm.mixing import mix_sources
from gearpulse.sources.outputs import OutputStore
from gearpulse.sources.tables import table_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and keep confidently identified documents.

    Null texts, texts without letters, and texts that tie between two languages are dropped.
    Unlabeled rows are classified like any other, but if no row has a label, the model has no
    languages and the result is empty. Duplicate rows are either all kept or all dropped.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ``doc_id``.

    Null text is treated as empty, and null ids sort last. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster.

    Null and blank texts never match and are kept. Null ids sort last, ties on id are broken by a
    hash of the text, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents with the default mix config; copies keep their ``doc_id``.

    A null source is treated as its own source. Null and blank texts have size 0, and a source with
    no words contributes no rows. Rows with the same source and id, including nulls, are sampled
    the same number of times.
    """
    return mix_sources(docs, default_mix_config())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, plus digests of the ids and the decoded text.

    Every row is encoded, including duplicates. Null or empty text produces no tokens. Output
    columns overwrite input columns of the same name.
    """
    return tokenize_documents(docs, load_default_vocabulary())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to a Parquet table named after the stage and read by the next
    one. Tables are stored in ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Empty input passes through all stages.
    """
    outputs = OutputStore(spark, output_dir)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs
