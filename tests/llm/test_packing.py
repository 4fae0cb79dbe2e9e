import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapwing.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from lapwing.llm.packing_plan import (
    non_negative_least_squares,
    plan_sequences,
    drop_underfilled_sequences,
)
from lapwing.llm.queries import packed_pieces, read
from lapwing.llm.tokens import Encoder
from tests.llm.corpora import documents, make_edge_case_rows

WHITESPACE_CHARS = "   \n\t\r\x0b\x1c\x85\xa0\u2003\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, "a", "é", "'s", "1", ".", "<", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(vocabulary, name):
    tokenizer_json = vocabulary.with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((20, 60))
    target = rng.normal(size=20) + 1
    solution = non_negative_least_squares(matrix, target)
    neg_grad = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_grad < 1e-8).all()
        and np.allclose(neg_grad * solution, 0)
    )


def test_plan_finds_optimum_missed_by_greedy_packing():
    histogram = np.bincount([5] * 1000 + [4] * 1000 + [3] * 1000, minlength=13)
    assert sum(plan_sequences(histogram).values()) == 1000


@pytest.mark.parametrize("scale", [0, 1, 30, 10**10])
def test_plan_assigns_each_item_exactly_once(scale):
    histogram = np.random.default_rng(scale).poisson(scale / np.arange(1, 66))
    histogram[0] = 0
    assigned_counts = np.zeros_like(histogram)
    for combination, count in plan_sequences(histogram).items():
        assert sum(combination) <= 64
        np.add.at(assigned_counts, list(combination), count)
    assert (assigned_counts == histogram).all()


def test_drops_most_padded_sequences_first_and_only_as_needed():
    plan = Counter({(4,): 100, (3,): 40, (2,): 20})
    fill_ratios = np.arange(5) / 4
    assert drop_underfilled_sequences(plan, fill_ratios, 0.2) == plan
    assert drop_underfilled_sequences(plan, fill_ratios, 0.125) == {
        (4,): 100,
        (3,): 40,
        (2,): 17,
    }
    assert drop_underfilled_sequences(plan, fill_ratios, 0.0) == {(4,): 100, (3,): 4}
    assert drop_underfilled_sequences(Counter({(1,): 1}), fill_ratios, 0.0) == {(1,): 1}


def assert_packs_each_id_once_with_low_padding(spark, source, tokenize):
    ids_by_doc = {
        row.doc_id: tokenize(row.text) for row in read(spark, source).collect()
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    pieces = packed_pieces(spark, source).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        data = np.array(
            token_ids[piece.start : packed_counts[piece.doc_id]], "<u4"
        ).tobytes()
        assert piece.ids_crc32 == zlib.crc32(data)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_query_packs_each_token_once_with_low_padding(spark, source, ids_of):
    assert_packs_each_id_once_with_low_padding(spark, source, ids_of)


def test_splits_poorly_fitting_documents_instead_of_padding(cramped, tmp_path, ids_of):
    texts = [" a b" * 550, " c d" * 700, " e f" * 1600] * 100
    documents(cramped, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_packs_each_id_once_with_low_padding(cramped, str(tmp_path), ids_of)


def test_densely_packs_duplicate_rows_much_shorter_than_bucket_width(
    spark, vocabulary, ids_of
):
    pieces = tokenize_into_pieces(
        documents(spark, [(None, "a b")] * 500), str(vocabulary), 1, 64
    )
    packed_df = pack(pieces, 64, sizes=4, max_padding=0)
    sequences = assemble_sequences(packed_df, 7, 64).orderBy("sequence_id").collect()
    ids = np.concatenate(
        [np.frombuffer(row.ids, "<u4")[: row.n_tokens] for row in sequences]
    )
    assert ids.tolist() == ids_of("a b") * 500
    assert len(sequences) <= len(ids) / 64 + 2


def test_edge_case_rows_round_trip_through_packing(odd, vocabulary, ids_of):
    packed_df = pack(tokenize_into_pieces(odd, str(vocabulary), 1, 512), 512, sizes=32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 512).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (512 - sequence.n_tokens)
        assert piece.offset in sequence.offsets
        actual[piece.doc_id].append(
            (piece.start, ids[piece.offset : piece.offset + piece.length])
        )
    for doc_id, text, *_ in make_edge_case_rows():
        token_ids = ids_of(text)
        expected[doc_id] += [
            (start, token_ids[start : start + 512])
            for start in range(0, len(token_ids), 512)
        ]
    assert all(
        sorted(actual[doc_id]) == sorted(pieces) for doc_id, pieces in expected.items()
    )
    assert pack(tokenize_into_pieces(odd.limit(0), str(vocabulary), 1)).collect() == []
