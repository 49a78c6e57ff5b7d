"""Test encoding and decoding against the SentencePiece library."""

import os
import struct
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from coverbook.llm.batches import to_list_array
from coverbook.llm.corpus import Corpus
from coverbook.llm.jobs import SENTENCEPIECE_MODEL_FILE, piece_encoding
from coverbook.llm.piece_codec import SentencePieceCodec
from coverbook.llm.sentence_pieces import decode_documents, encode_documents, read_model
from tests.llm.samples import frame, random_prose


@pytest.fixture(scope="module")
def model(spark):
    return read_model(
        spark,
        "file://" + os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE),
    )


def build_unigram_model(pieces):
    """Serialize a unigram model with default settings from (piece, score, type) tuples."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    return b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )


def random_texts(alphabet, count=1_500):
    rng = Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


def assert_matches_library(model, texts, **options):
    codec = SentencePieceCodec(model, **options)
    processor = SentencePieceProcessor(model_proto=model)
    encoded = to_list_array(*codec.encode(texts))
    assert encoded.to_pylist() == processor.encode(texts, num_threads=1)
    assert codec.decode(encoded) == [
        processor.decode(ids) for ids in encoded.to_pylist()
    ]


def test_bpe_model_matches_library(model):
    alphabet = [
        *"aaeinst  \n\t\r.,-=*1é梦😀\x00▁𐍈",
        " " * 9,
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "ла",
    ]
    runs = [character * n for character in " a-" for n in range(70)]
    assert_matches_library(model, random_texts(alphabet) + runs)


def test_word_cache_eviction_preserves_token_ids(model):
    assert_matches_library(
        model, random_texts([*"aeinst  é", "the", "ing"]), memory_bytes=5_000
    )


@pytest.mark.parametrize("spanning", [[], ["b▁a"]], ids=["words", "across_words"])
def test_unigram_model_matches_library(spanning):
    rng = Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "abc",
        "▁a",
        "aa",
        "aaa",
        "cx",
        "▁ca",
        *spanning,
    ]
    scored_pieces = [(piece, -rng.randint(1, 6), 1) for piece in pieces]
    model = build_unigram_model(
        [("<unk>", 0, 2), ("<s>", 0, 3), ("[sep]", 0, 4), *scored_pieces]
    )
    assert_matches_library(model, random_texts([*"aabbcc  xz", "[sep]"]))


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        None,
        "",
        "  two  gaps ",
        "𐍈\x00\n<s>",
        random_prose(Random(1), 80_000),
        "a▁b",
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    encoded_df = encode_documents(frame(spark, rows), model)
    assert [row.lossless for row in encoded_df.collect()] == [
        text != "a▁b" for _, text in rows
    ]
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert decode_documents(encoded_df, model).collect() == expected


def test_decodes_null_control_and_invalid_ids(spark, model):
    id_lists = [None, [1, 2], [264, None, -1, 10**12], [3 + 0xFF]]
    encoded_df = frame(
        spark, list(enumerate(id_lists)), "doc_id bigint, piece_ids array<bigint>"
    )
    texts = [row.text for row in decode_documents(encoded_df, model).collect()]
    assert texts == ["", "", "a" + " ⁇ " * 3, "\ufffd"]


def test_job_encodes_every_document(spark, small_dir, model):
    processor = SentencePieceProcessor(model_proto=model)
    docs = Corpus(spark, small_dir).documents().collect()
    ids_by_doc = {doc.doc_id: processor.encode(doc.text) for doc in docs}
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert sorted(piece_encoding(spark, small_dir).collect()) == sorted(expected)
