"""Encode and decode token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wastetrail.llm.batches import (
    byte_lengths,
    list_sizes,
    to_list_array,
    sizes_to_offsets,
    iter_text_blocks,
    concat_text_bytes,
)
from wastetrail.llm.words import WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BYTES_PER_CALL = 4096
_SPACE, _LINE_FEED = 0x20, 0x0A
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > _SPACE and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_IS_ASCII_VISIBLE = np.array([_SPACE < byte < 0x7F for byte in range(256)])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b'!"#$%&()*+,-./' for byte in range(256)])


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class TextEncoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    The file is read on the driver and serialised with the tasks. A byte-level BPE tokenizer never
    merges across words, so texts are split at word boundaries and each distinct word is encoded
    once per task, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        self.special_strings = tuple(token["content"] for token in added_tokens)
        self.id_count = max(
            [
                len(config["model"]["vocab"]),
                *(token["id"] + 1 for token in added_tokens),
            ]
        )
        self._by_word = _supports_word_splitting(config)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of 32-bit token ids."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        data = concat_text_bytes(texts)
        text_offsets = sizes_to_offsets(byte_lengths(texts))
        word_offsets = _find_word_boundaries(data, text_offsets)
        ids = self._memo(_strings_from_buffers(data, word_offsets))
        id_offsets = sizes_to_offsets(list_sizes(ids))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return to_list_array(ids.flatten(), np.diff(id_offsets))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        if not self._by_word:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return b"".join(self._spellings[ids].tolist()).decode(errors="replace")

    def decode_texts(self, ids: pa.ListArray) -> pa.Array:
        """Invert ``encode``. Each list of ids must decode to complete UTF-8 characters."""
        if not self._by_word:
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        tokens = pa.array(self._spellings, pa.binary()).take(ids.flatten())
        return pc.binary_join(to_list_array(tokens, list_sizes(ids)), b"").cast(
            pa.string()
        )

    @cached_property
    def _spellings(self) -> np.ndarray:
        """The raw bytes of each id in a byte-level vocabulary, which has one character per byte."""
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        unprintable = sorted(set(range(256)) - set(alphabet))
        char_to_byte = dict(zip(alphabet[-len(unprintable) :], unprintable))
        bytes_by_id = np.full(self.id_count, b"", object)
        for token, token_id in self._tokenizer.get_vocab().items():
            is_added = token in self.special_strings
            token_bytes = (
                token.encode()
                if is_added
                else token.translate(char_to_byte).encode("latin-1")
            )
            bytes_by_id[token_id] = token_bytes
        return bytes_by_id

    @cached_property
    def _id_bytes(self) -> np.ndarray:
        return np.fromiter(map(len, self._spellings), np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threading because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, recovering word boundaries from the tokens' byte lengths."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        data = concat_text_bytes(words)
        offsets = sizes_to_offsets(byte_lengths(words))
        # The tokenizer always splits before a space that is followed by a visible character.
        inner_offsets = offsets[1:-1]
        is_implicit_split = (data[inner_offsets] == _SPACE) & (np.diff(offsets)[1:] > 1)
        is_implicit_split[is_implicit_split] = _IS_VISIBLE_LEAD_BYTE[
            data[inner_offsets[is_implicit_split] + 1]
        ]
        segments = _strings_from_buffers(
            data, np.concatenate(([0], inner_offsets[~is_implicit_split], [len(data)]))
        )
        blocks = iter_text_blocks(segments, _BYTES_PER_CALL)
        encoded = (
            encode([block.to_pylist()], is_pretokenized=True)[0].ids for block in blocks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        id_offsets = np.searchsorted(sizes_to_offsets(self._id_bytes[ids]), offsets)
        return to_list_array(ids, np.diff(id_offsets))


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _supports_word_splitting(config: dict) -> bool:
    """Check that splitting with ``_find_word_boundaries`` leaves this tokenizer's ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(map(_is_split_safe_token, config["added_tokens"]))
    )


def _is_split_safe_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and min(token["content"]) > "/"


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offsets where the byte-level pre-tokenizer always splits.

    Splits are guaranteed before a space adjacent to a visible character, on both sides of a line
    feed between two visible characters, and between a letter and following punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    candidates = np.flatnonzero(data[1:-1] <= ord("/")) + 1
    candidates = candidates[~is_boundary[candidates] & ~is_boundary[candidates + 1]]
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    follows_visible = _IS_ASCII_VISIBLE[prev_byte]
    precedes_visible = _IS_VISIBLE_LEAD_BYTE[next_byte]
    space_split = (curr_byte == _SPACE) & (follows_visible | precedes_visible)
    line_feed_split = (curr_byte == _LINE_FEED) & follows_visible & precedes_visible
    is_boundary[
        candidates[
            space_split
            | line_feed_split
            | (_IS_PUNCTUATION[curr_byte] & _IS_ASCII_LETTER[prev_byte])
        ]
    ] = True
    is_boundary[candidates[line_feed_split] + 1] = True
    return np.flatnonzero(is_boundary)
