"""Byte-pair encoding (BPE) and decoding of full texts using streaming transducers.

A token is emitted as soon as it is outside the vocabulary's lookahead window, so merging uses
constant memory regardless of word length. Rows are processed independently with no shuffle:
duplicate rows produce identical output, and empty input produces an empty result. Only the
vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.llm.bpe_streams import TextDecoder, TextEncoder, build_decoding_table
from gearpulse.llm.bpe_vocabulary import Vocabulary
from gearpulse.llm.columns import extract_struct_fields, pack, text_or_empty, unpack
from gearpulse.llm.execution import set_default_arrow_batch_size


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text``; null or empty text yields no tokens.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return docs.withColumn(
        "token_ids", _map_token_ids(docs, vocabulary, lambda ids: ids, "array<int>")
    )


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, readable: bool = True
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, ignoring null arrays and null or unknown ids.

    Token bytes are concatenated, with spaces between words if the vocabulary has an end-of-word
    suffix. With ``readable=False`` and no decoder in the tokenizer config, the output matches the
    ``tokenizers`` library: the raw token strings, separated by spaces.
    """
    set_default_arrow_batch_size(rows.sparkSession)
    decode_udf = F.arrow_udf(_make_decoder(rows, vocabulary, readable), "string")
    return rows.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable[[pa.Array, pa.Array], dict[str, pa.Array]],
    schema: str,
    readable: bool = True,
) -> DataFrame:
    """Encode and decode each text in a single task and add the columns from ``build_columns``.

    ``build_columns`` receives a batch of token ids and decoded texts, as produced by
    :func:`encode_texts` and :func:`decode_tokens`, and returns the columns of ``schema`` keyed by
    name. Only those columns are serialized back to Spark.
    """
    decode = _make_decoder(docs, vocabulary, readable)

    def postprocess(ids: pa.Array) -> pa.Array:
        return pa.record_batch(build_columns(ids, decode(ids))).to_struct_array()

    packed_df = pack(
        docs, _map_token_ids(docs, vocabulary, postprocess, schema).alias("trip")
    )
    return unpack(
        packed_df,
        **extract_struct_fields("trip", *packed_df.schema["trip"].dataType.names),
    )


def _map_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    postprocess: Callable[[pa.Array], pa.Array],
    schema: str,
) -> Column:
    """Return a column that tokenizes ``text`` and applies ``postprocess`` to each batch of ids."""
    set_default_arrow_batch_size(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(TextEncoder(Vocabulary(*broadcast_vocabulary.value))) as encoder:
            for texts in batches:
                buffer, offsets = bytearray(), [0]
                for text in texts.to_pylist():
                    for ids in encoder.encode(text):
                        buffer += ids
                    offsets.append(len(buffer) // 4)
                yield postprocess(
                    pa.ListArray.from_arrays(offsets, np.frombuffer(buffer, np.int32))
                )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each downstream reference.
    return encode.asNondeterministic()(text_or_empty().cast("binary"))


def _make_decoder(
    rows: DataFrame, vocabulary: Vocabulary, readable: bool
) -> Callable[[pa.Array], pa.Array]:
    broadcast_table = rows.sparkSession.sparkContext.broadcast(
        build_decoding_table(vocabulary, readable)
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        decoder = TextDecoder(*broadcast_table.value)
        texts = [decoder.decode(ids.values) if ids.is_valid else "" for ids in id_lists]
        return pa.array(texts, pa.string())

    return decode
