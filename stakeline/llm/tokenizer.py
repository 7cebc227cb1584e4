"""Tokenizer wrappers for Spark tasks, supporting ``tokenizers`` ``.json`` files and SentencePiece ``.model`` files."""

from __future__ import annotations

import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from stakeline.llm.texts import dictionary_encode, lengths_to_offsets, split_words

MAX_FILE_BYTES = 64 << 20
# Use large slices, because each distinct word is encoded only once per slice.
TOKENIZER_SLICE_BYTES = 16 << 20

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_PUNCTUATION = '.,;:!?#$%&*")'
# Used to check whether a tokenizer ignores case and whitespace and splits letters from punctuation.
_PROBE_TEXT = (
    "The  quick\tFOX, isn't\nthere... Déjà vu? Größe: 1234! antidisestablishmentarianism. 東京 "
    + _LETTERS
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    return (SentencePieceTokenizer if Path(path).suffix == ".model" else JsonTokenizer)(
        spark, path
    )


class Tokens(NamedTuple):
    """Token ids and character offsets. ``starts_unit(i)`` is true if no merge can cross the start of token ``i``."""

    ids: list[int]
    offsets: list[tuple[int, int]]
    starts_unit: Callable[[int], bool]


class BroadcastTokenizer(ABC):
    """Base class for tokenizers whose vocabulary file is read on the driver and broadcast to executors.

    Texts are encoded without added special tokens, truncation or padding.
    """

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary file")
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())

    @abstractmethod
    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array."""

    @abstractmethod
    def with_offsets(self, text: str) -> Tokens:
        """Encode one text and return its tokens with their character offsets."""

    @abstractmethod
    def vocabulary_size(self) -> int:
        """Return the maximum token id plus one."""

    @property
    @abstractmethod
    def longest_special(self) -> int:
        """Upper bound on the character length of a special token, which is matched whole before other processing."""


class SentencePieceTokenizer(BroadcastTokenizer):
    """Tokenizer backed by a SentencePiece model.

    SentencePiece has no pre-tokens, so merge boundaries fall between characters that are never adjacent in any piece.
    """

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition.value)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(self.library.encode(text), np.uint32) for text in texts.to_pylist()
        ]

    def with_offsets(self, text: str) -> Tokens:
        encoding = self.library.encode_as_offset_mapping(text)
        pieces = encoding["pieces"]
        vocab_bigrams = self._joined_characters
        return Tokens(
            encoding["ids"],
            encoding["offsets"],
            lambda i: (pieces[i - 1][-1], pieces[i][0]) not in vocab_bigrams,
        )

    def vocabulary_size(self) -> int:
        return self.library.vocab_size()

    @cached_property
    def longest_special(self) -> int:
        return max(map(len, self._pieces))

    @cached_property
    def _pieces(self) -> list[str]:
        return [
            self.library.id_to_piece(token_id)
            for token_id in range(self.vocabulary_size())
        ]

    @cached_property
    def _joined_characters(self) -> set[tuple[str, str]]:
        return {pair for piece in self._pieces for pair in pairwise(piece)}


class JsonTokenizer(BroadcastTokenizer):
    """Tokenizer backed by a Hugging Face ``tokenizers`` JSON file. Merge boundaries fall between pre-tokens."""

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        if self._encodes_words_alone:
            return self._ids_by_word(texts)
        return [
            np.array(self._encode(text).ids, np.uint32) for text in texts.to_pylist()
        ]

    def with_offsets(self, text: str) -> Tokens:
        encoding = self._encode(text)
        word_ids = encoding.word_ids
        return Tokens(
            encoding.ids, encoding.offsets, lambda i: word_ids[i - 1] != word_ids[i]
        )

    def vocabulary_size(self) -> int:
        return self.library.get_vocab_size()

    @cached_property
    def longest_special(self) -> int:
        return max(
            (
                len(token.content)
                for token in self.library.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def _encode(self, text: str) -> Encoding:
        return self.library.encode(text, add_special_tokens=False)

    @cached_property
    def _encodes_words_alone(self) -> bool:
        added_tokens = self.library.get_added_tokens_decoder().values()
        adds_only_markup = all(
            re.fullmatch(r"<\S+>|\[\S+\]", token.content) for token in added_tokens
        )
        if not (self.library.pre_tokenizer and adds_only_markup):
            return False
        return (
            self._ids_by_word(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._encode(_PROBE_TEXT).ids
        )

    def _ids_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each distinct word once, which is much faster because most words repeat.

        Only valid for tokenizers that encode words independently of context. For further reuse, words made of Latin
        letters and trailing punctuation are split into those two parts, which are encoded separately.
        """
        words, parent_indices = split_words(texts)
        distinct_words, word_codes = dictionary_encode(words)
        suffixes = pc.utf8_ltrim(distinct_words, _LETTERS)
        is_splittable = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        stems, stem_codes = dictionary_encode(
            pc.if_else(
                is_splittable,
                pc.utf8_lower(pc.ascii_rtrim(distinct_words, _PUNCTUATION)),
                "",
            )
        )
        remainders, remainder_codes = dictionary_encode(
            pc.if_else(is_splittable, suffixes, distinct_words)
        )

        stem_ids = _pack_token_ids(self._merged(stems.to_pylist())).take(stem_codes)
        remainder_ids = _pack_token_ids(
            self._encode(remainder).ids for remainder in remainders.to_pylist()
        ).take(remainder_codes)
        _, offsets, data = (
            pc.binary_join_element_wise(
                stem_ids, remainder_ids, _pack_token_ids([[]])[0]
            )
            .take(word_codes)
            .buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64)[
            lengths_to_offsets(np.bincount(parent_indices, minlength=len(texts)))
        ]
        return [
            np.frombuffer(data[start:stop], np.uint32)
            for start, stop in pairwise(text_offsets.tolist())
        ]

    def _merged(self, stems: list[str]) -> Iterable[list[int]]:
        """Map stems to the model's alphabet and tokenize them directly, since a lowercase stem is already one pre-token."""
        pre_tokenize = self.library.pre_tokenizer.pre_tokenize_str
        tokenize = self.library.model.tokenize
        alphabet = str.maketrans(
            {
                letter: "".join(piece for piece, _ in pre_tokenize(letter))
                for letter in _LETTERS
            }
        )
        translated_stems = (
            stem if stem.isascii() else stem.translate(alphabet) for stem in stems
        )
        return ([token.id for token in tokenize(stem)] for stem in translated_stems)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids into one Arrow binary value of uint32 integers."""
    flat_ids, offsets = [], [0]
    for ids in id_lists:
        flat_ids += ids
        offsets.append(4 * len(flat_ids))
    buffers = [
        None,
        pa.py_buffer(np.array(offsets, np.int64)),
        pa.py_buffer(np.array(flat_ids, np.uint32)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
