"""Tokenize a chunk of texts into dictionary-encoded arrays, so each distinct word is processed only once."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Term boundaries: anything other than letters, digits and marks, or a character of a script without spaces.
TERM_DELIMITER_PATTERN = r"[^\pL\pN\pM]+|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
# Byte translation table for the ASCII case: lowercases letters and maps delimiters to spaces.
ASCII_TERMS = np.array(
    [ord(char.lower() if char.isalnum() else " ") for char in map(chr, range(128))],
    np.uint8,
)
ASCII_TERMS = np.append(ASCII_TERMS, np.arange(128, 256, dtype=np.uint8))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: text ``i`` is the ``vocabulary`` entries at ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across chunks."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, vocabulary_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocabulary_values`` (one per vocabulary entry) over the words of each text."""
        return sum_segments(np.asarray(vocabulary_values)[self.codes], self.offsets)

    def distinct(self) -> "Words":
        """Deduplicate the words within each text. Word order is not preserved."""
        packed_pairs = sorted_distinct(self.owners << 32 | self.codes)
        offsets = np.searchsorted(packed_pairs, np.arange(len(self) + 1) << 32)
        return Words(self.vocabulary, packed_pairs.astype(np.int32), offsets)


def from_lists(word_lists: pa.ListArray) -> Words:
    """Encode lists of strings as ``Words``, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, returning the matches of ``WORD_PATTERN`` unchanged."""
    return from_lists(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms. In scripts without spaces, each character is a term."""
    buffer, offsets = to_byte_buffer(texts)
    words = split_words(
        from_byte_buffer(translate(buffer, ASCII_TERMS), offsets).view(
            pa.large_string()
        )
    )
    vocabulary_terms = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), TERM_DELIMITER_PATTERN, r" \1 "
        )
    )
    terms = pa.LargeListArray.from_arrays(
        vocabulary_terms.offsets, vocabulary_terms.codes
    ).take(words.codes)
    return Words(
        vocabulary_terms.vocabulary,
        terms.values.to_numpy(),
        terms.offsets.to_numpy()[words.offsets],
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts as one byte array, with the offset of each text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[binary_texts.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets


def from_byte_buffer(buffer: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the output of ``to_byte_buffer`` without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, buffer))],
    )


def translate(buffer: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[buffer]`` without upcasting each byte to an index type."""
    return np.frombuffer(bytearray(buffer).translate(table), np.uint8)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = mix_hashes(ngram_hashes + hashes[offset : offset + ngram_count])
    return ngram_hashes


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively. The multiplier is the odd integer nearest to 2^64 / golden ratio."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting, which is much faster for integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums
