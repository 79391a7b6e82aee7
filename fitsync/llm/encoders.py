"""Wrappers for public tokenizers that find where tokenized chunks can be split and merged.

These tokenizers pre-tokenize text into words in a left-to-right scan with no lookbehind, then
encode each word independently. Once two scans of the same text start a word at the same offset,
they produce the same tokens from there on. A *stable boundary* is a word start far enough from the
chunk edges that it cannot be an artifact of a truncated special token or of the scan's lookahead.

Encoders store the contents of the tokenizer file, so executors do not need access to it.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from fitsync.llm.arrays import row_sums, is_run_start
from fitsync.llm.words import SPACE, text_bytes

MAX_FILE_BYTES = 128 * 1024**2

_LOOK_AHEAD = 4
_MAX_CACHED_PIECES = 750_000
_MAX_CACHED_PIECE_LENGTH = 40
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def load_encoder(path: str) -> JsonEncoder | SentencePieceEncoder:
    file = Path(path)
    encoder_classes = {".json": JsonEncoder, ".model": SentencePieceEncoder}
    if file.suffix not in encoder_classes:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    return encoder_classes[file.suffix](file.read_bytes())


class JsonEncoder:
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer, with truncation and padding disabled."""

    def __init__(self, definition: bytes):
        self._definition = definition.decode()
        self._known: dict[str, int] = {}
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        self._margin = _LOOK_AHEAD + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        self._opens_word = _get_word_start_bytes(config)

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, encoding repeated words only once where safe."""
        if self._opens_word is None:
            return np.array(self._lengths(texts.to_pylist()), np.int64)
        data, text_offsets = text_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._opens_word[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        lengths = self._remembered_lengths(pieces.dictionary.to_pylist())
        return row_sums(
            lengths[pieces.indices.to_numpy()],
            np.searchsorted(boundaries, text_offsets),
        )

    def stable_boundaries(self, text: str) -> tuple[int, dict[int, int]]:
        """Return the token count and a character offset to token index map of stable boundaries."""
        encoding = self._library.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_starts = np.flatnonzero(is_run_start(np.array(encoding.word_ids))).tolist()
        return len(encoding), {
            offsets[token_idx][0]: token_idx
            for token_idx in reversed(word_starts)
            if self._margin <= offsets[token_idx][0] <= len(text) - self._margin
        }

    def _remembered_lengths(self, pieces: list[str]) -> np.ndarray:
        lengths = np.array([self._known.get(piece, -1) for piece in pieces], np.int64)
        miss_indices = np.flatnonzero(lengths < 0)
        uncached = [pieces[idx] for idx in miss_indices.tolist()]
        lengths[miss_indices] = new_lengths = self._lengths(uncached)
        if len(self._known) < _MAX_CACHED_PIECES:
            self._known.update(
                p
                for p in zip(uncached, new_lengths)
                if len(p[0]) <= _MAX_CACHED_PIECE_LENGTH
            )
        return lengths

    def _lengths(self, texts: list[str], batch_size: int = 256) -> list[int]:
        encode = self._library.encode_batch_fast
        return [
            len(encoding)
            for start in range(0, len(texts), batch_size)
            for encoding in encode(
                texts[start : start + batch_size], add_special_tokens=False
            )
        ]


class SentencePieceEncoder:
    """Wrapper for a SentencePiece model. Words start at spaces, unless any piece spans a space."""

    def __init__(self, definition: bytes):
        self._definition = definition
        processor = self._load()
        pieces = (
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        )
        self._splits_at_spaces = not any(
            _WORD_BOUNDARY_MARKER in p.lstrip(_WORD_BOUNDARY_MARKER) for p in pieces
        )

    @cached_property
    def _library(self):
        return self._load()

    def _load(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._definition)

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._library.encode(text)) for text in texts.to_pylist()], np.int64
        )

    def stable_boundaries(self, text: str) -> tuple[int, dict[int, int]]:
        """Return the token count and a character offset to token index map of stable boundaries."""
        encoded = self._library.encode(text, return_type="offset_mapping")
        pieces = encoded["pieces"]
        return len(pieces), {
            start: token_idx
            for token_idx, (start, _) in enumerate(encoded["offsets"])
            if self._splits_at_spaces
            and pieces[token_idx].startswith(_WORD_BOUNDARY_MARKER)
            and not pieces[token_idx - 1].endswith(_WORD_BOUNDARY_MARKER)
            and _LOOK_AHEAD <= start <= len(text) - _LOOK_AHEAD
        }


def _get_word_start_bytes(config: dict) -> np.ndarray | None:
    """Return a mask of the byte values before which a space always starts a new word.

    Returns None unless the tokenizer is plain byte-level BPE.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    is_word_start = np.arange(256) > SPACE
    is_word_start[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return is_word_start
