"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than 1/(k+1) of a sequence and at most 1/k of it is in size class k, and a sequence of class k holds
exactly k such pieces. The algorithm needs no search or global state, so each task packs its own documents in one
streaming pass, with one open sequence per class. There is no shuffle, and task retries produce the same sequences.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from waymark.llm.byte_bpe import Vocabulary, encoder
from waymark.llm.corpus import text_or_empty
from waymark.llm.tasks import (
    SUB_BATCH_BYTES,
    batch_by_size,
    iter_sub_batches,
    prepare_executors,
)

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"
ID_BYTES = 4

_SEQUENCES_PER_TASK = 2**32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicLayout:
    """Size classes for packing sequences of ``capacity`` tokens.

    Short pieces, in class ``classes`` or higher, are packed together using next-fit.
    A piece that would leave more than ``max_slack`` tokens of its 1/k slot unused is split at exactly 1/(k+1), and the
    remainder falls into a class of much shorter pieces. Setting ``max_slack`` to ``capacity`` splits only documents
    that are longer than a sequence.
    """

    capacity: int = 2048
    classes: int = 16
    max_slack: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_slack cannot be negative"
            )

    def cut(self, doc_id: int | None, token_ids: bytes) -> Iterator[Piece]:
        """Split one document's token ids into pieces."""
        start, num_tokens = 0, len(token_ids) // ID_BYTES
        while start < num_tokens:
            length = min(num_tokens - start, self.capacity)
            size_class = self.capacity // length
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.max_slack
            ):
                length = self.capacity // (size_class + 1)
            yield Piece(
                doc_id,
                start,
                length,
                num_tokens,
                token_ids[start * ID_BYTES : (start + length) * ID_BYTES],
            )
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces into sequences by size class."""
        open_sequences, short_pieces, short_tokens = defaultdict(list), [], 0
        for piece in pieces:
            size_class = self.capacity // piece.length
            if size_class < self.classes:
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield open_sequences.pop(size_class)
                continue
            if short_tokens + piece.length > self.capacity:
                yield short_pieces
                short_pieces, short_tokens = [], 0
            short_pieces.append(piece)
            short_tokens += piece.length
        yield from self._combine(
            [
                piece
                for sequence in (*open_sequences.values(), short_pieces)
                for piece in sequence
            ]
        )

    def _combine(self, remaining: list[Piece]) -> Iterator[list[Piece]]:
        """Pack the remaining pieces from all size classes using first-fit decreasing."""
        remaining = sorted(remaining, key=lambda piece: -piece.length)
        while remaining:
            sequence = []
            deferred = []
            free_capacity = self.capacity
            for piece in remaining:
                if piece.length <= free_capacity:
                    sequence.append(piece)
                    free_capacity -= piece.length
                else:
                    deferred.append(piece)
            yield sequence
            remaining = deferred


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    layout: HarmonicLayout = HarmonicLayout(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and assign every token to exactly one piece of a sequence.

    ``tokenizer_path`` is a byte-level BPE file from the ``tokenizers`` library. The result has ``PIECE_SCHEMA``:
    ``ids`` are little-endian 32-bit integers, ``start`` is the piece's token offset in the document, and ``offset`` is
    its token offset in the sequence. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``eos_id``. Rows with a null or duplicate id are each packed in full, like any
    other row. Other columns are ignored.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    row_type = to_arrow_type(StructType.fromDDL(PIECE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = 0

        def iter_pieces() -> Iterator[Piece]:
            nonlocal base_sequence_id
            for batch in batches:
                for batch_slice in iter_sub_batches(batch["text"]):
                    base_sequence_id = batch["task"][0].as_py() * _SEQUENCES_PER_TASK
                    encoded = encoder(vocabulary)(
                        batch["text"][batch_slice]
                    ).to_pylist()
                    for doc_id, token_ids in zip(
                        batch["doc_id"][batch_slice].to_pylist(), encoded
                    ):
                        yield from layout.cut(doc_id, token_ids + eos_bytes)

        def iter_rows() -> Iterator[tuple]:
            for sequence_index, sequence in enumerate(layout.fill(iter_pieces())):
                offset = 0
                for piece in sequence:
                    yield *piece, base_sequence_id + sequence_index, offset
                    offset += piece.length

        for rows in batch_by_size(
            iter_rows(), lambda row: len(Piece(*row[:-2]).ids), SUB_BATCH_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    prepare_executors(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    # Row order after a shuffle is nondeterministic, so sort to make task retries reproducible.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "task", spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = repeat(
        lit(pad_id.to_bytes(ID_BYTES, "little").hex()),
        (capacity - col("n_tokens")).cast("int"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(token_ids, unhex(padding)).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
