"""Tests for tokenizer parity with the SentencePiece library and encode/decode round trips."""

import os
import random
import struct
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clickloom.errors import SettingsError
from clickloom.llm import queries
from clickloom.llm.kernels.lattice import build_suffix_array
from clickloom.llm.sentence_pieces import DEFAULT_MODEL, LATTICE_BYTES, Tokenizer
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs,
    read_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def write_model(
    path, scores: dict[str, float], algorithm: int, tidies_spaces=False
) -> str:
    """Write a SentencePiece protobuf model with the given pieces and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(piece, score, 1) for piece, score in scores.items()]
    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    trainer_spec = encode_field(2, bytes([0x18, algorithm, 0x98, 0x02, 1]))
    path.write_bytes(
        b"".join(entries) + trainer_spec + encode_field(3, bytes([0x20, tidies_spaces]))
    )
    return str(path)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aab\0", min_size=1, max_size=40), min_size=1))
def test_suffixes_are_sorted_up_to_word_boundary(words):
    data = b"".join(word.encode() + b"\xff" for word in words)
    suffix_lengths = np.array(
        [data.index(b"\xff", pos) - pos for pos in range(len(data))]
    )
    suffix_array = build_suffix_array(
        np.frombuffer(data, np.uint8), suffix_lengths, depth=48
    )
    suffixes = [data[pos : pos + suffix_lengths[pos] + 1] for pos in suffix_array]
    assert (
        suffixes == sorted(suffixes)
        and sorted(suffix_array) == np.flatnonzero(suffix_lengths).tolist()
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, tokenizer, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, len(library))
    ]
    char_runs = [char * length for char in " a=-\n" for length in range(1, 40)]
    pools = [pieces, pieces[:500], char_runs]
    texts = EDGE_CASE_TEXTS | {
        100 + n: "".join(rng.choice(rng.choice(pools)) for _ in range(8))
        for n in range(3_000)
    }
    encoded_df = tokenizer.encode(make_docs(spark, texts))
    expected = {
        doc_id: (library.encode(text or ""), True) for doc_id, text in texts.items()
    }
    assert collect_by_doc_id(encoded_df, "token_ids", "round_trip") == expected
    decoded = collect_by_doc_id(
        tokenizer.decode(with_clashing_columns(encoded_df)), "text"
    )
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}


@pytest.mark.parametrize("algorithm", [1, 2], ids=["unigram", "byte-pair"])
def test_matches_sentencepiece_on_ties_and_unreachable_pieces(
    spark, tmp_path, algorithm
):
    rng = random.Random(algorithm)
    pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abé", repeat=size)
    ]
    pieces = [*"▁abé", "▁▁", "▁a", "▁ab", *rng.sample(pieces, 70)]
    scores = {piece: -rng.randint(1, 6) for piece in pieces}
    path = write_model(tmp_path / "small.model", scores, algorithm)
    texts = {
        n: "".join(rng.choices("aaabbéé ?", k=rng.randrange(40))) for n in range(1_000)
    }
    actual = collect_by_doc_id(
        Tokenizer(path).encode(make_docs(spark, texts)), "token_ids"
    )
    assert actual == dict(
        zip(texts, SentencePieceProcessor(path).encode(list(texts.values())))
    )


def test_literal_space_marker_is_flagged_as_lossy_or_encoded_as_bytes(
    spark, tokenizer, library
):
    docs_df = make_docs(spark, {1: "a▁b"})
    assert_rows_equal(tokenizer.encode(docs_df), [(1, library.encode("a▁b"), False)])
    assert_rows_equal(
        tokenizer.decode(tokenizer.encode(docs_df, keep_space_marks=True)), [(1, "a▁b")]
    )


def test_decode_handles_null_control_and_invalid_token_ids(spark, tokenizer, library):
    word_ids = library.encode("word")
    token_ids = {
        1: None,
        2: [],
        3: [1, *word_ids, 2],
        4: [*word_ids, -1, None, 2**40],
        5: [*word_ids, 3 + 0xC3],
    }
    encoded_df = table(
        spark, token_ids.items(), "doc_id bigint, token_ids array<bigint>"
    )
    expected = {1: "", 2: "", 3: "word", 4: "word" + " ⁇ " * 3, 5: "word\ufffd"}
    assert collect_by_doc_id(tokenizer.decode(encoded_df), "text") == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer, library):
    rows = [(1, "same"), (1, "same"), (None, "nameless")]
    expected = [(doc_id, library.encode(text), True) for doc_id, text in rows]
    assert_rows_equal(tokenizer.encode(make_docs(spark, rows)), expected)
    assert tokenizer.decode(tokenizer.encode(make_docs(spark, {}))).isEmpty()


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(SettingsError, match="rewrites the text"):
        Tokenizer(
            write_model(tmp_path / "tidy.model", {"▁": -1}, 1, tidies_spaces=True)
        )
    with pytest.raises(SettingsError, match="span words"):
        Tokenizer(
            write_model(tmp_path / "long.model", {"▁": -1, "a": -1, "a▁a": -1}, 1)
        )


def test_query_token_ids_match_sentencepiece(spark, data_dir, library):
    actual = collect_by_doc_id(
        queries.sentence_piece_ids(spark, data_dir), "token_ids", "round_trip"
    )
    assert actual == {
        doc_id: (library.encode(text), True)
        for doc_id, text in read_texts(data_dir).items()
    }


def test_encodes_text_with_distinct_words_exceeding_lattice_capacity(
    spark, tokenizer, library
):
    text = " ".join(f"wört{n:x}" for n in range(LATTICE_BYTES // 3))
    encoded_df = tokenizer.encode(make_docs(spark, {1: text}))
    assert collect_by_doc_id(encoded_df, "token_ids", "round_trip") == {
        1: (library.encode(text), True)
    }
