"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

import os
import sys
import unicodedata
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from beatbook.llm.byte_pairs import (
    SPLIT_PATTERN,
    MAX_ROW_WIDTH,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from beatbook.llm.frames import text_digest
from beatbook.llm.packing import pack_sequences
from beatbook.llm.queries import RANKS_FILE, token_round_trip
from beatbook.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

SINGLE_BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encoded(texts: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    token_ids, offsets = vocabulary.encode(texts)
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


def encode_reference_bytes(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("aeth 's\n\t1!é"), min_size=1, max_size=8))
def test_token_ids_match_tiktoken(vocabulary, library, texts):
    assert encoded(texts, vocabulary) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_unicode_character_classes_match_tiktoken(vocabulary, library):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [f"  {character}'s" for character in assigned]
    assert encoded(texts, vocabulary) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize(
    "length", [MAX_ROW_WIDTH - 1, MAX_ROW_WIDTH, MAX_ROW_WIDTH + 1, 20_001]
)
def test_matrix_and_heap_merges_match_tiktoken_on_long_pieces(
    vocabulary, library, length
):
    texts = [
        generate_text(0, length).replace(" ", "")[:length],
        "a" * length,
        "-" * length,
        " " * length,
    ]
    assert encoded(texts, vocabulary) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_ties_merge_leftmost_pair_and_whole_tokens_skip_merging():
    small_vocab = Vocabulary([*SINGLE_BYTES, b"aa", b"xyz"])
    assert encoded(["aaa", "xyz", "xyzx"], small_vocab) == [
        [256, 97],
        [257],
        list(b"xyzx"),
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary(SINGLE_BYTES[1:])


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    decoded_df = decode_tokens(
        encode_texts(documents(spark, make_edge_case_rows()), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encode_reference_bytes(library, text), (text or "").encode())
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, len(packed_ids) // 4, packed_ids, text)
        for doc_id, packed_ids, text in expected
    )


def test_passthrough_columns_allow_packing_by_bpe_token_count(
    spark, vocabulary, library
):
    passthrough_cols = ("source", text_digest().alias("digest"))
    tokens_df = encode_texts(
        documents(spark, make_edge_case_rows()), vocabulary, *passthrough_cols
    )
    packed_df = pack_sequences(
        tokens_df, n_tokens=col("n_tokens"), cluster=col("digest")
    )
    expected = Counter()
    for doc_id, text, source in make_edge_case_rows():
        expected[doc_id, source] += max(
            1, len(encode_reference_bytes(library, text)) // 4
        )
    token_totals = packed_df.groupBy("doc_id", "source").sum("n_tokens").collect()
    assert {(doc_id, source): n for doc_id, source, n in token_totals} == expected


@pytest.mark.parametrize("name", ["text", "doc_id", "n_tokens"])
def test_rejects_conflicting_passthrough_column_name(spark, vocabulary, name):
    with pytest.raises(ValueError, match="names of their own"):
        encode_texts(documents(spark, []), vocabulary, name)


def test_null_token_ids_decode_to_empty_bytes(spark, vocabulary):
    df = create_small_dataframe(
        spark, [(None, "stale")], "token_ids binary, decoded string"
    )
    assert collect_multiset(decode_tokens(df, vocabulary)) == Counter([(None, b"")])


def test_token_round_trip_digests_match_tiktoken(spark, medium_dir, library):
    expected = Counter()
    for doc_id, text in read_rows(medium_dir, "doc_id", "text"):
        packed_ids = encode_reference_bytes(library, text)
        digests = (
            sha256(data).hexdigest() for data in (packed_ids, (text or "").encode())
        )
        expected[doc_id, len(packed_ids) // 4, *digests] += 1
    assert collect_multiset(token_round_trip(spark, medium_dir)) == expected
