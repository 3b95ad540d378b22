"""Encode texts as token ids with a ``tokenizers`` vocabulary, caching the ids of repeated words."""

import codecs
import json
import string
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daybars.llm.words import (
    from_byte_buffer,
    hash_strings,
    lengths_to_offsets,
    to_byte_buffer,
    translate,
)

# Number of hash slots in the piece cache, and the size in bytes above which the cache is cleared.
CACHE_SLOTS = 2**21
CACHE_BYTES = 16 * 2**20

# Byte class flags. A piece may start at a SPACE after a VISIBLE, or at a STOP after a LETTER (two bits apart).
SPACE, STOP, VISIBLE, LETTER = 1, 2, 4, 8
BYTE_CLASSES = np.zeros(256, np.uint8)
BYTE_CLASSES[0x21:0x7F] = VISIBLE
BYTE_CLASSES[[*b" \t\r\n"]] = SPACE
BYTE_CLASSES[[*string.ascii_letters.encode()]] |= LETTER
# Exclude punctuation used in special tokens.
BYTE_CLASSES[[ord(char) for char in string.punctuation if char not in "<|>[]_"]] |= STOP

# A word of Latin-1 letters, which the pre-tokenizer would not split.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_fallback_code_points = count(0x100)
BYTE_SYMBOLS = "".join(
    (
        symbol
        if symbol.isprintable() and symbol != " "
        else chr(next(_fallback_code_points))
    )
    for symbol in map(chr, range(256))
)


class Encoder:
    """Caching encoder whose ids exactly match tokenizing each full text without adding special tokens.

    A byte-level BPE tokenizer never merges a visible character with the whitespace after it, or a
    letter with the punctuation after it. Texts are split at these boundaries, and each distinct piece
    is tokenized once. Texts are not split for other tokenizer types.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the start offset of each text."""
        buffer, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if self.may_cut:
            is_boundary[1:-1] = _find_piece_boundaries(buffer)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_byte_buffer(buffer, boundaries).dictionary_encode()
        ids, piece_offsets = to_byte_buffer(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the ids of distinct pieces as bytes. Cache lookups compare the pieces to detect hash collisions."""
        if self.known_pieces.nbytes + self.known_ids.nbytes > CACHE_BYTES:
            self._forget()
        slots = (hash_strings(pieces) % CACHE_SLOTS).view(np.int64)
        entries = self.slots[slots]
        cache_misses = np.flatnonzero(
            pc.not_equal(self.known_pieces.take(entries), pieces)
        )
        entries[cache_misses] = len(self.known_pieces) + np.arange(len(cache_misses))
        new_pieces = pieces.take(cache_misses).cast(pa.binary())
        self.known_ids = pa.concat_arrays([self.known_ids, self._tokenize(new_pieces)])
        self.known_pieces = pa.concat_arrays([self.known_pieces, new_pieces])
        self.slots[slots] = entries
        return self.known_ids.take(entries).cast(pa.large_binary())

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        plain_mask = (
            np.asarray(
                pc.match_substring_regex(pieces.view(pa.string()), PLAIN_WORD_PATTERN)
            )
            & self.may_cut
        )
        tokenize_word = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode
        ids = [
            (
                [
                    token.id
                    for token in tokenize_word(
                        codecs.charmap_decode(piece, "strict", BYTE_SYMBOLS)[0]
                    )
                ]
                if is_plain
                else encode(piece.decode(), add_special_tokens=False).ids
            )
            for piece, is_plain in zip(
                pieces.to_numpy(zero_copy_only=False), plain_mask.tolist(), strict=True
            )
        ]
        packed = np.fromiter(chain.from_iterable(ids), np.uint32)
        return from_byte_buffer(
            packed, lengths_to_offsets([*map(len, ids)]) * packed.itemsize
        ).cast(pa.binary())

    def _forget(self) -> None:
        self.slots = np.zeros(CACHE_SLOTS, np.int32)
        self.known_pieces = self.known_ids = pa.array([b""])


def _find_piece_boundaries(buffer: np.ndarray) -> np.ndarray:
    """Return a mask over all bytes but the first, true where no token can span the byte and its predecessor."""
    classes = translate(buffer, BYTE_CLASSES)
    # No two-byte character from U+00C0 on is whitespace, and up to U+00FF all but two are letters.
    lead_offsets = np.flatnonzero((buffer[:-1] >= 0xC3) & (buffer[:-1] <= 0xDF))
    is_letter = (buffer[lead_offsets] == 0xC3) & ~np.isin(
        buffer[lead_offsets + 1], (0x97, 0xB7)
    )
    classes[lead_offsets + 1] = VISIBLE | LETTER * is_letter
    return (classes[:-1] >> 2) & classes[1:] != 0


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["rstrip"] or token["single_word"] or "<" not in token["content"]
            for token in added
        )
        and not any(
            _find_piece_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in added
        )
    )
