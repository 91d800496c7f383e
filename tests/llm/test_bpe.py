"""Tests that the streaming BPE encoder and decoder match the ``tokenizers`` library."""

import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gearpulse.llm import jobs
from gearpulse.llm.bpe import decode_tokens, encode_texts
from gearpulse.llm.bpe_streams import (
    MergeTransducer,
    TextDecoder,
    TextEncoder,
    build_decoding_table,
)
from gearpulse.llm.bpe_vocabulary import read_vocabulary, compute_lookahead
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    run_query,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aetZ 19.'\n\t\r\x0b\x00\x1c\x85\xa0\u180e\u2003\u200b\u2028\u3000\ufeffΣİßé\u0301ǅ½語한🙂",
    *[
        "'s",
        "'LL",
        "the",
        "ing",
        "  ",
        "ΟΔΟΣ",
        "\u1112\u1161",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    return read_vocabulary(path), Tokenizer.from_file(str(path))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_lookahead_only_follows_merge_chains_of_increasing_rank():
    assert compute_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert compute_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 2
    with pytest.raises(ValueError):
        compute_lookahead([("ab", "c"), ("a", "b")])


def test_encoder_matches_reference_on_special_characters(tokenizers):
    vocabulary, reference = tokenizers
    encoder = TextEncoder(vocabulary)
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
        ids = np.frombuffer(b"".join(encoder.encode(text.encode())), np.int32)
        assert ids.tolist() == encode_token_ids(reference, text), ascii(text)


@pytest.mark.parametrize("letters", ["a", "ha", "etaoinshr", "語é"])
def test_encodes_long_word_with_bounded_buffer(tokenizers, letters):
    vocabulary, reference = tokenizers
    word = "".join(random.Random(0).choices(letters, k=20_000))
    transducer = MergeTransducer(vocabulary)
    data = word.encode()
    ids = []
    for start in range(0, len(data), 7):
        ids += transducer.feed(data[start : start + 7])
        assert len(transducer.pending) <= transducer.window < 2000
    assert ids + transducer.finish() == encode_token_ids(reference, word)


def test_decoder_only_buffers_incomplete_character(tokenizers):
    vocabulary, reference = tokenizers
    decoder = TextDecoder(*build_decoding_table(vocabulary, True))
    text = "naïve 語 🜁🙂 end"
    parts = []
    for token in encode_token_ids(reference, text):
        parts.append(decoder.feed(pa.array([token])))
        assert len(decoder.held) <= 4
    assert "".join(parts) + decoder.finish() == text
    malformed_ids = [vocabulary.byte_ids[0xE8], None, -1, 10**9]
    assert decoder.decode(pa.array(malformed_ids)) == "\ufffd"


def test_round_trips_edge_case_documents(spark, tokenizers):
    vocabulary, reference = tokenizers
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    result = decode_tokens(encode_texts(docs, vocabulary), vocabulary, readable=False)
    rows = result.collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert row.token_ids == encode_token_ids(reference, row.text)
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert vocabulary.word_end or row.decoded == (row.text or "")
    assert_columns_preserved(result)
    assert encode_texts(docs.limit(0), vocabulary).collect() == []
    null_ids_df = create_documents_df(spark, [(None,)], "token_ids array<int>")
    assert decode_tokens(null_ids_df, vocabulary).first().decoded == ""


def test_job_matches_reference_and_encodes_once(spark, data_dir):
    reference = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.VOCABULARY_FILE}"
    )
    expected = []
    for doc_id, text in run_query(data_dir, "SELECT doc_id, text FROM documents"):
        ids = encode_token_ids(reference, text)
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    result = jobs.token_round_trip(spark, data_dir)
    assert get_physical_plan(result).count("encode(") == 1
    assert_same_rows(result.collect(), expected)
