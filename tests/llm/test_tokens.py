"""Tests for tokenization, the token count cache, and SentencePiece."""

import functools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from deedworks.llm import piece_lattice, queries
from deedworks.llm.piece_lattice import best_paths, decode_pieces, encode_pieces
from deedworks.llm.piece_model import PieceModel
from deedworks.llm.token_counts import count_tokens
from deedworks.llm.tokenizing import Encoder, get_vocabulary_path
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_rows,
    load_document_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"ab Z9.,'!<|>-_\n\t\r\x1c\x85\xa0 　̸́éΣİ日😀",
    *("'s", "'ll", "  ", " the", "<|endoftext|>", "<|startoftext|>"),
]


@functools.cache
def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


@functools.cache
def load_encoder(name: str) -> Encoder:
    return Encoder(Path(get_vocabulary_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def reference_token_counts(rows) -> list[tuple]:
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(queries.COUNTING_VOCABULARY, text)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY]
)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_fragment_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = load_encoder(name).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_unknown_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.COUNTING_VOCABULARY))
    tokenizer.pre_tokenizer.add_prefix_space = True
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["one, two\nthree."]))
    assert ids.tolist() == tokenizer.encode("one, two\nthree.").ids


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    rows = make_edge_case_rows()
    cache_dir = str(tmp_path)
    vocab_path = get_vocabulary_path(queries.COUNTING_VOCABULARY)
    distinct_count = len({text or "" for _, text in rows})
    assert (
        count_tokens(make_documents_df(spark, []), vocab_path, cache_dir).count() == 0
    )
    assert_rows_equal(
        count_tokens(make_documents_df(spark, rows), vocab_path, cache_dir),
        ((*row, False) for row in reference_token_counts(rows)),
    )
    assert spark.read.parquet(cache_dir).count() == distinct_count

    next_batch = [rows[3], (50, "new text"), (51, "new text")]
    result_df = count_tokens(
        make_documents_df(spark, next_batch), vocab_path, cache_dir
    )
    assert_rows_equal(
        result_df, ((*row, row[0] == 4) for row in reference_token_counts(next_batch))
    )
    assert spark.read.parquet(cache_dir).count() == distinct_count + 1

    other_vocab_df = count_tokens(
        make_documents_df(spark, next_batch),
        get_vocabulary_path(queries.PACKING_VOCABULARY),
        cache_dir,
    )
    assert other_vocab_df.filter("cached").count() == 0


def test_count_query_matches_reference_tokenizer(spark, given_dir):
    expected = (
        (*row, row[2] > 1024)
        for row in reference_token_counts(load_document_rows(given_dir))
    )
    assert_rows_equal(queries.token_counts(spark, given_dir), expected)


def reference_sentencepiece_ids(model_path: str, rows) -> list[tuple]:
    processor = SentencePieceProcessor(model_file=model_path)
    return [(doc_id, tuple(processor.encode(text or ""))) for doc_id, text in rows]


@pytest.mark.parametrize("frequent_words", [0, 500])
def test_viterbi_matches_sentencepiece_bpe_and_round_trips(spark, frequent_words):
    rng = random.Random(5)
    model_path = get_vocabulary_path(queries.PIECE_MODEL)
    texts = [
        char * size + suffix
        for char in " -a="
        for size in range(1, 110, 3)
        for suffix in ("", "the")
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(200)]
    texts += ["".join(rng.choices("eatnl ", k=60)) for _ in range(200)] + [
        Path(__file__).read_text("utf-8")
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    result_df = decode_pieces(
        encode_pieces(make_documents_df(spark, rows), model_path, frequent_words),
        model_path,
    )
    expected = (
        (*encoded_row, text or "")
        for encoded_row, (_, text) in zip(
            reference_sentencepiece_ids(model_path, rows), rows
        )
    )
    assert_rows_equal(result_df.select("doc_id", "ids", "text"), expected)


def test_best_paths_handles_long_words_and_tied_merges(spark):
    rng = random.Random(7)
    model_path = get_vocabulary_path(queries.PIECE_MODEL)
    model = PieceModel(model_path)
    reference_proto = ModelProto.FromString(Path(model_path).read_bytes())
    reference_proto.normalizer_spec.add_dummy_prefix = False
    alphabets = [
        [*model.pieces, "\n", "\U0001f9ff"],
        "aen ",
        "-=\n",
        [" ", " " * 7, "if", "\ufeff"],
    ]
    words = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 6)))
        for alphabet in alphabets * 3000
    }
    words |= {
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(100, 350, 7)
    }
    words = sorted(
        words
        | {
            char * size
            for char in " ="
            for size in (110, 111, 112, 127, 222, 223, 30_000)
        }
    )
    expected = SentencePieceProcessor(
        model_proto=reference_proto.SerializeToString()
    ).encode(words)
    paths = best_paths(spark.createDataFrame(pa.table({"word": words})), model, 8)
    assert_rows_equal(paths, zip(words, map(tuple, expected)))


def test_word_without_lattice_path_raises(spark, monkeypatch):
    monkeypatch.setattr(
        piece_lattice,
        "best_paths",
        lambda *args: best_paths(*args).filter("word != ' two'"),
    )
    with pytest.raises(PythonException, match="1 words have no path"):
        encode_pieces(
            make_documents_df(spark, [(1, "one two")]),
            get_vocabulary_path(queries.PIECE_MODEL),
        ).collect()


def test_viterbi_matches_sentencepiece_unigram(spark, tmp_path, given_dir):
    # Build a unigram model from the existing vocabulary with random log probabilities.
    rng = random.Random(6)
    model = ModelProto.FromString(
        Path(get_vocabulary_path(queries.PIECE_MODEL)).read_bytes()
    )
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces:
        piece.score = rng.uniform(-12, -4) if piece.type == piece.NORMAL else 0
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(model.SerializeToString())
    rows = [
        (1, "  Unbelievable   segmentation of 😀 words\n"),
        (2, None),
        (3, load_document_rows(given_dir)[0][1][:300]),
    ]
    subwords = [piece.piece for piece in model.pieces[300:900] if piece.piece.isalpha()]
    rows.append((4, "".join(rng.sample(subwords, 150))))
    assert_rows_equal(
        encode_pieces(make_documents_df(spark, rows), str(model_path)).select(
            "doc_id", "ids"
        ),
        reference_sentencepiece_ids(str(model_path), rows),
    )


def test_decodes_edge_case_ids_and_encodes_empty_input(spark):
    model_path = get_vocabulary_path(queries.PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=model_path)
    id_lists = [
        [],
        [1, *processor.encode("two words"), 2],
        [*processor.encode("a"), 0, processor["<0xFF>"]],
    ]
    encoded_df = spark.createDataFrame([(None,), *zip(id_lists)], "ids array<int>")
    assert_rows_equal(
        decode_pieces(encoded_df, model_path).select("text"),
        [("",), *((processor.decode(ids),) for ids in id_lists)],
    )
    invalid_df = spark.createDataFrame([([None, -1, 32_000],)], "ids array<int>")
    assert decode_pieces(invalid_df, model_path).first().text.split() == ["⁇"] * 3
    assert encode_pieces(make_documents_df(spark, []), model_path).count() == 0


def test_piece_query_matches_sentencepiece_and_round_trips(spark, given_dir):
    expected = reference_sentencepiece_ids(
        get_vocabulary_path(queries.PIECE_MODEL), load_document_rows(given_dir)
    )
    result_df = queries.sentence_pieces(spark, given_dir).select(
        "doc_id", "ids", "round_trip"
    )
    assert_rows_equal(result_df, ((*row, True) for row in expected))
