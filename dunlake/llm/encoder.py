"""Encode text to token IDs with the `tokenizers` library, encoding each distinct word in a chunk only once.

A byte-level tokenizer never merges tokens across the space or newline directly before a word. Texts can therefore
be split there, and the pieces encoded in any order, without changing the token IDs. Other tokenizers fall back to
encoding whole texts.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from dunlake.llm.batches import (
    iter_chunks,
    strings_from_bytes,
    lengths_to_offsets,
    to_bytes,
)

# Possible UTF-8 lead bytes of a whitespace or control character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Encode pieces in runs, as call overhead exceeds the cost of one word. The library uses about 100 bytes per token.
_PIECES_PER_RUN = 256
_BYTES_PER_CALL = 128 << 10


class Encoder:
    """Encodes text without adding special tokens. Disables truncation and padding on the given tokenizer.

    If `parse_special` is true, special token strings in the input are encoded as those tokens.
    """

    def __init__(self, tokenizer: Tokenizer, parse_special: bool) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special

        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._by_words = _is_plain_byte_level_bpe(self._tokenizer)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets delimiting each text. Null texts produce no tokens."""
        if not self._by_words:
            return self._encode_whole(texts.fill_null(""))
        data, offsets = to_bytes(texts)
        split_mask = self._safe_cuts(data, offsets)
        split_mask[offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = strings_from_bytes(data, piece_offsets).dictionary_encode()
        token_ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)],
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split offsets in `data`: spaces or newlines followed by a word in the same text."""
        split_mask = np.zeros(len(data) + 1, bool)
        separator_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        split_mask[separator_offsets] = self._begins_word[data[separator_offsets + 1]]
        split_mask[offsets - 1] = False
        return split_mask

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode concatenated runs of pieces, then map the tokens back to each piece by byte offset."""
        data, offsets = to_bytes(pieces)
        is_run_start = ~self._safe_cuts(data, offsets)[offsets]
        is_run_start[::_PIECES_PER_RUN] = True
        token_ids, _ = self._encode_whole(
            strings_from_bytes(data, offsets[is_run_start])
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [np.empty(0, np.uint32)], []
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], size=_BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where each token character maps to one input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(model.token_to_id(char) is not None for char in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )
