"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``1 / (k + 1)`` and at most ``1 / k`` of the sequence capacity belongs to size
class ``k``, and a sequence of that class holds exactly ``k`` pieces. The shortest pieces share a
final class that is packed with next-fit. Each task packs its own documents as it tokenizes them,
with one open sequence per class, so there is no token shuffle or coordination between workers.

Without further splitting, class 1 pieces would waste a quarter of each sequence on average. A
document that would need too much padding is therefore split at the slot size of the next class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import Columns, map_batches
from tidemill.llm.columns import sanitize_text
from tidemill.llm.tokens import Encoder, broadcast_tokenizer

ID_BYTES = 4

_PIECE_FIELDS = (
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
)
_SEQUENCE_SCHEMA = (
    f"size_class int, n_tokens int, ids binary, pieces array<struct<{_PIECE_FIELDS}>>"
)
_IDS_PER_BATCH = 2**19


@dataclass(frozen=True)
class HarmonicClasses:
    """Defines ``count`` size classes for packing sequences of ``capacity`` tokens.

    A piece is split further if the unused fraction of its slot would exceed ``max_padding``.
    At 0.5 or above, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    count: int = 12
    max_padding: float = 0.03

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.count < 2 or self.max_padding < 0:
            raise ValueError(f"not a usable set of classes: {self}")

    def of(self, length: int) -> int:
        """Return the size class for a piece of ``length`` tokens."""
        return min(self.capacity // length, self.count)

    def next_piece(self, remaining: int) -> int:
        """Return the length of the next piece, given a document's ``remaining`` token count."""
        if remaining >= self.capacity:
            return self.capacity
        k = self.of(remaining)
        fits = k == self.count or remaining >= (1 - self.max_padding) * (
            self.capacity // k
        )
        return remaining if fits else self.capacity // (k + 1)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    size_classes: HarmonicClasses = HarmonicClasses(),
    tokenizer_path: str | None = None,
    end_id: int = 1,
    pad_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and return one row per packed sequence.

    Every token belongs to exactly one piece. ``ids`` holds ``n_tokens`` little-endian uint32 token
    IDs, padded to capacity with ``pad_id`` unless ``n_tokens`` is a power of two. ``pieces`` lists
    each piece's ``doc_id``, its ``start`` within that document's ``doc_tokens``, its ``length`` and
    its ``offset`` in the sequence. ``size_class`` is null for the few sequences built from pieces
    left over at the end of a task.

    Every row is treated as a document, including duplicates and rows with a null ID. A null or
    empty text produces only ``end_id``. Sequence assignment and the unique ``sequence_id`` depend
    on input partitioning but not on row order within a partition, so task retries are deterministic.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    end_bytes, pad_bytes = (
        token.to_bytes(ID_BYTES, "little") for token in (end_id, pad_id)
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for doc_id, token_ids in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield from _split_document(
                    doc_id,
                    np.asarray(token_ids, "<u4").tobytes() + end_bytes,
                    size_classes,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequences = _pack_pieces(tokenize_and_split(batches), size_classes)
        while sequence_batch := list(
            islice(sequences, max(1, _IDS_PER_BATCH // size_classes.capacity))
        ):
            yield list(
                zip(
                    *(
                        (k, *_build_sequence(pieces, size_classes.capacity, pad_bytes))
                        for k, pieces in sequence_batch
                    )
                )
            )

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    sequences = map_batches(
        texts.sortWithinPartitions("id", "text"), pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its slice of the token ``ids``."""
    token_ids = F.col("ids").substr(
        F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        token_ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _split_document(
    doc_id: int | None, token_ids: bytes, size_classes: HarmonicClasses
) -> Iterator[_Piece]:
    start, n_tokens = 0, len(token_ids) // ID_BYTES
    while start < n_tokens:
        stop = start + size_classes.next_piece(n_tokens - start)
        yield _Piece(
            doc_id,
            start,
            stop - start,
            n_tokens,
            token_ids[start * ID_BYTES : stop * ID_BYTES],
        )
        start = stop


def _pack_pieces(
    pieces: Iterable[_Piece], size_classes: HarmonicClasses
) -> Iterator[tuple[int | None, list[_Piece]]]:
    """Pack pieces into sequences, yielding the size class and pieces of each."""
    open_bins: dict[int, list[_Piece]] = {}
    last_bin_remaining = size_classes.capacity
    for piece in pieces:
        k = size_classes.of(piece.length)
        if k == size_classes.count:
            if piece.length > last_bin_remaining:
                yield k, open_bins.pop(k)
                last_bin_remaining = size_classes.capacity
            last_bin_remaining -= piece.length
        open_bins.setdefault(k, []).append(piece)
        if k < size_classes.count and len(open_bins[k]) == k:
            yield k, open_bins.pop(k)
    remaining_pieces = [piece for open_bin in open_bins.values() for piece in open_bin]
    for packed_bin in _first_fit_decreasing(remaining_pieces, size_classes.capacity):
        yield None, packed_bin


def _first_fit_decreasing(
    pieces: list[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    pending = sorted(pieces, key=lambda piece: -piece.length)
    while pending:
        remaining_capacity = capacity
        current_bin = []
        deferred = []
        for piece in pending:
            if piece.length <= remaining_capacity:
                remaining_capacity -= piece.length
                current_bin.append(piece)
            else:
                deferred.append(piece)
        yield current_bin
        pending = deferred


def _build_sequence(
    pieces: list[_Piece], capacity: int, pad_bytes: bytes
) -> tuple[int, bytes, list[tuple]]:
    n_tokens, piece_metadata = 0, []
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    padding = b"" if n_tokens.bit_count() == 1 else pad_bytes * (capacity - n_tokens)
    return (
        n_tokens,
        b"".join([*(piece.ids for piece in pieces), padding]),
        piece_metadata,
    )
