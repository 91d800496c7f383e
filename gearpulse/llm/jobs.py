"""Jobs that each apply one corpus operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding, label). Each job returns a result for every input row and
replaces output text with a digest, so results are cheap to store and compare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.llm.bpe import round_trip
from gearpulse.llm.bpe_vocabulary import Vocabulary, read_vocabulary
from gearpulse.llm.columns import collapse_whitespace, word_count
from gearpulse.llm.embedding_dedup import find_near_duplicates
from gearpulse.llm.exact_dedup import find_exact_duplicate_groups
from gearpulse.llm.jaccard_join import find_jaccard_groups
from gearpulse.llm.language_id import fit_language_model, identify_languages
from gearpulse.llm.line_dedup import remove_aligned_lines
from gearpulse.llm.mixing import MixConfig, plan_mix, round_robin_weights
from gearpulse.llm.substring_dedup import remove_repeated_words
from gearpulse.llm.suffix_dedup import remove_repeated_bytes
from gearpulse.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from gearpulse.sources.tables import table_path
from gearpulse.workspace import materialize

VOCABULARY_FILE = "word_bpe_49k.json"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def default_mix_config() -> MixConfig:
    """Return a mix with a 1.5x corpus budget, round-robin weights 3, 1, 2 and at most 2 epochs."""
    return MixConfig(round_robin_weights(3, 1, 2), budget=1.5, max_epochs=2)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_vocabulary(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page; pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        _read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count, using Jaccard >= 0.75 on five-word shingles."""
    return find_jaccard_groups(_read_texts(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document, and report the removed blocks."""
    return remove_aligned_lines(_read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences and return per-document removal statistics."""
    normalized_text = F.trim(collapse_whitespace())
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = _read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and canonical row after whitespace normalization."""
    return find_exact_duplicate_groups(_read_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, including repeats."""
    docs = _read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(doc_sizes, default_mix_config(), F.col("size")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group, linking same-label vectors with cosine similarity >= 0.93."""
    result = find_near_duplicates(_read_table(spark, data_dir, "embeddings"))
    return result.groups.withColumn("audited_recall", F.lit(round(result.recall, 6)))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(
        _read_texts(spark, data_dir),
        load_default_vocabulary(tokenizer_dir),
        keep_ids=False,
    )


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and digests of the token ids and decoded text.

    Also returns ``token_ids`` if ``keep_ids`` is set. The ids are hashed as little-endian 32-bit
    integers, and decoded as specified in the tokenizer file.
    """

    def build_token_columns(
        token_ids: pa.Array, decoded: pa.Array
    ) -> dict[str, pa.Array]:
        columns = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256_digests(
                ids.values.to_numpy().astype("<u4") for ids in token_ids
            ),
            "decoded_sha256": _sha256_digests(text.as_buffer() for text in decoded),
        }
        return columns | {"token_ids": token_ids} if keep_ids else columns

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>" if keep_ids else ""
    return round_trip(
        docs, vocabulary, build_token_columns, schema, readable=False
    ).drop("text")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _sha256_digests(buffers: Iterable) -> pa.Array:
    return pa.array([hashlib.sha256(data).hexdigest() for data in buffers], pa.string())
