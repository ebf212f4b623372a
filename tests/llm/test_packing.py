"""Tests for sequence packing, verified by a round trip to the reference tokenizer's token IDs."""

from array import array
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from tests.llm.brute_force import get_sequence_lengths
from tests.llm.corpora import (
    TOKENIZER_EDGE_CASES,
    corpus,
    generate_random_texts,
    prose,
    rows_match,
)
from waymark.llm import byte_bpe
from waymark.llm.packing import (
    ID_BYTES,
    HarmonicLayout,
    assemble_sequences,
    pack_documents,
)

END, PAD = 1, 60_000


def test_packs_each_token_exactly_once_with_low_padding(spark, tokenizer_path, encode):
    rng = Random(1)
    texts = [
        None,
        "",
        prose(0, 300_000),
        *generate_random_texts(TOKENIZER_EDGE_CASES, 3000, 9),
    ]
    texts += [prose(seed, rng.randrange(1200)) for seed in range(1, 500)]
    packed = pack_documents(
        corpus(spark, enumerate(texts)), tokenizer_path, END
    ).toArrow()
    pieces = sorted(packed.to_pylist(), key=lambda piece: piece["start"])

    expected = [[*encode(text), END] for text in texts]
    actual = defaultdict(list)
    for piece in pieces:
        assert (piece["start"], piece["doc_tokens"]) == (
            len(actual[piece["doc_id"]]),
            len(expected[piece["doc_id"]]),
        )
        actual[piece["doc_id"]] += array("I", piece["ids"])
    assert [actual[doc_id] for doc_id in range(len(texts))] == expected
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(
            spark.createDataFrame(packed), 2048, PAD
        ).collect()
    }
    assert all(
        sequences[piece["sequence_id"]].ids.startswith(
            piece["ids"], ID_BYTES * piece["offset"]
        )
        for piece in pieces
    )
    assert all(
        array("I", row.ids)[row.n_tokens :].tolist() == [PAD] * (2048 - row.n_tokens)
        for row in sequences.values()
    )


def test_chunk_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 2000)
    mapper = byte_bpe.ChunkMapper(str.encode)
    for seed in range(20):
        texts = ["", *generate_random_texts(TOKENIZER_EDGE_CASES, 10 * seed, 30, seed)]
        assert mapper(pa.array(texts)).to_pylist() == [text.encode() for text in texts]


def test_size_class_packs_fixed_piece_count_per_sequence():
    layout = HarmonicLayout(capacity=12, classes=5, max_slack=12)
    lengths = [7, 5, 4, 6, 4, 3, 4, 3, 3, 3, 12 + 8]
    pieces = (
        piece
        for length in lengths
        for piece in layout.cut(None, bytes(ID_BYTES * length))
    )
    piece_lengths = [
        [piece.length for piece in sequence] for sequence in layout.fill(pieces)
    ]
    assert piece_lengths == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 3], [12], [8]]


@pytest.mark.parametrize(
    "layout",
    [
        HarmonicLayout(1),
        HarmonicLayout(7, 20, 0),
        HarmonicLayout(100, 1),
        HarmonicLayout(2048, 64, 0),
    ],
    ids=str,
)
def test_layout_preserves_token_count_and_respects_capacity(layout):
    lengths = range(1, 300)
    pieces = (
        piece
        for length in lengths
        for piece in layout.cut(length, bytes(ID_BYTES * length))
    )
    seq_lengths = [
        sum(piece.length for piece in sequence) for sequence in layout.fill(pieces)
    ]
    assert (
        sum(seq_lengths) == sum(lengths)
        and 0 < min(seq_lengths)
        and max(seq_lengths) <= layout.capacity
    )


def test_packing_keeps_duplicate_rows_and_is_order_independent(spark, tokenizer_path):
    rows = [(None, "a"), (None, "a"), (1, "a b"), (1, None)]
    first, second = (
        pack_documents(corpus(spark, order).coalesce(1), tokenizer_path, END).collect()
        for order in (rows, rows[::-1])
    )
    assert first == second
    assert rows_match(
        [(piece.doc_id, piece.length) for piece in first],
        [(None, 2), (None, 2), (1, 3), (1, 1)],
    )
    assert pack_documents(corpus(spark, []), tokenizer_path, END).isEmpty()
