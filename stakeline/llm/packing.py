"""Packing documents into training sequences so that similar documents share a sequence.

Each document's bag of token ids is randomly projected into a low-dimensional space. Documents are then ordered along a
Hilbert curve, which preserves locality, so consecutive documents are close in that space. Their token ids are
concatenated in that order and split into fixed-length sequences, so only the last sequence can need padding. Adjacent
duplicates would teach a model to copy, so each copy of a document is packed in a separate pass along the curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id, rpad

from stakeline.llm.rows import doc_id, repeat_rows, row_hash
from stakeline.llm.texts import map_texts, make_struct_array, iter_slices
from stakeline.llm.token_counts import tokenize_with_splicing
from stakeline.llm.tokenizer import (
    TOKENIZER_SLICE_BYTES,
    BroadcastTokenizer,
    load_tokenizer,
)
from stakeline.operators.ranking import with_running_totals
from stakeline.runtime import materialize

SEQUENCE_LENGTH = 4096
DIMENSIONS = 6
WHOLE_TEXT_BYTES = 1 << 18

_KEY_BITS = 63
_PIECES_PER_BATCH = 1024
_PIECE_NUMERIC_COLUMNS = (
    "doc_id",
    "copy_no",
    "curve_key",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, splitting them into pieces at sequence boundaries.

    Returns one row per piece: ``doc_id, copy_no, curve_key, doc_tokens, start, length, sequence_id, offset, ids``.

    Each document is encoded as the token ids of its full text followed by ``end_id``. A piece stores ``length`` tokens
    from index ``start`` as little-endian uint32 values in ``ids``, and begins at ``offset`` in its sequence. Sequences
    are numbered from 0 in Hilbert order, with ties broken by document id so that the result is deterministic.

    A null or empty text encodes to just ``end_id``, and empty input returns no pieces. Duplicate rows are numbered from
    0 in ``copy_no``, and all first copies precede any second copy. Texts larger than ``WHOLE_TEXT_BYTES`` are tokenized
    in chunks and spliced together, which produces the same ids.
    """
    if not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(f"the curve needs 2 to {_KEY_BITS} dimensions")
    encoder = _DocumentEncoder(
        load_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        dimensions,
        seed,
        WHOLE_TEXT_BYTES,
    )
    encoding = map_texts(
        encoder.encode,
        "curve_key long, doc_tokens long, ids binary",
        TOKENIZER_SLICE_BYTES,
    )
    encoded = docs.select(doc_id(), row_hash(), encoding.alias("encoding")).select(
        "doc_id", "row_hash", "encoding.*"
    )
    keyed_docs = materialize(encoded.withColumn("key", monotonically_increasing_id()))
    # Range-sort only the metadata columns, so the token ids are shuffled just once, in the final join.
    sort_columns = ["curve_key", "doc_id", "row_hash"]
    deduplicated = keyed_docs.groupBy(*sort_columns, "doc_tokens").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    copies = repeat_rows(deduplicated, "copies", "copy_no")
    running_totals = with_running_totals(
        copies, ["copy_no", *sort_columns, "key"], {"reached": "doc_tokens"}
    )
    end_offsets = running_totals.select("key", "copy_no", "reached")
    schema = ", ".join(
        [*(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS), "ids binary"]
    )
    return keyed_docs.join(end_offsets, "key").mapInArrow(
        partial(_split_into_pieces, sequence_length=sequence_length), schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one ``sequence_id, n_tokens, ids`` row per sequence.

    Sequences are padded to ``sequence_length`` unless their token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr(
            "aggregate(sort_array(collect_list(struct(offset, ids))).ids, X'', (a, b) -> concat(a, b)) AS ids"
        ),
    )
    n_bytes = expr(f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}))")
    return sequences.withColumn(
        "ids", rpad("ids", n_bytes, lit(pad_id.to_bytes(4, "little")))
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits level by level now gives the key's Gray code, which is decoded here.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass
class _DocumentEncoder:
    tokenizer: BroadcastTokenizer
    end_id: int
    dimensions: int
    seed: int
    whole_text_bytes: int

    @cached_property
    def _directions(self) -> np.ndarray:
        """Gaussian random projection matrix with one row per token id."""
        n_ids = max(self.tokenizer.vocabulary_size(), self.end_id + 1)
        return np.random.default_rng(self.seed).standard_normal(
            (n_ids, self.dimensions)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        is_long = pc.binary_length(texts).to_numpy() > self.whole_text_bytes
        tokenized_docs = self.tokenizer.ids(pc.if_else(is_long, "", texts))
        for row in np.flatnonzero(is_long):
            tokenized_docs[row] = tokenize_with_splicing(
                self.tokenizer, texts[row].as_py()
            )
        id_dtype = np.min_scalar_type(len(self._directions) - 1).newbyteorder("<")
        end_bytes = np.array(self.end_id, id_dtype).tobytes()
        bits = _KEY_BITS // self.dimensions
        # Coordinates are roughly standard normal, so this logistic function maps them almost uniformly onto (0, 1).
        quantiles = 1 / (
            1 + np.exp(-1.7 * np.array([self._point(ids) for ids in tokenized_docs]))
        )
        return make_struct_array(
            curve_key=hilbert_keys(np.rint(quantiles * (2**bits - 1)), bits),
            doc_tokens=pa.array([len(ids) + 1 for ids in tokenized_docs]),
            ids=pa.array(
                [ids.astype(id_dtype).tobytes() + end_bytes for ids in tokenized_docs]
            ),
        )

    def _point(self, ids: np.ndarray) -> np.ndarray:
        """Return the random projection of a document's unit vector of square-root token frequencies."""
        unique_ids, counts = np.unique(ids, return_counts=True)
        return np.sqrt(counts / max(len(ids), 1)) @ self._directions.take(
            unique_ids, axis=0
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.int64()) for name in _PIECE_NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    for batch in batches:
        for rows in iter_slices(batch["ids"]):
            pieces = (
                piece
                for doc in batch[rows].to_pylist()
                for piece in _pieces(doc, sequence_length)
            )
            yield from (
                pa.RecordBatch.from_pylist(list(chunk), schema)
                for chunk in batched(pieces, _PIECES_PER_BATCH)
            )


def _pieces(doc: dict, sequence_length: int) -> Iterator[dict]:
    ids = np.frombuffer(doc["ids"], f"<u{len(doc['ids']) // doc['doc_tokens']}")
    start, doc_offset = 0, doc["reached"] - len(ids)
    while start < len(ids):
        sequence_id, offset = divmod(doc_offset + start, sequence_length)
        piece = ids[start : start + sequence_length - offset].astype("<u4")
        position = {
            "start": start,
            "length": len(piece),
            "sequence_id": sequence_id,
            "offset": offset,
        }
        yield doc | position | {"ids": piece.tobytes()}
        start += len(piece)
