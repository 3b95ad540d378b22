"""Per-task selection of the n-grams in a batch of texts that are counted in the current step."""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybars.llm.counters import KEY_TERMINATOR
from daybars.llm.words import (
    from_byte_buffer,
    hash_strings,
    mix_hashes,
    to_byte_buffer,
    translate,
)

# Both kinds of delimiter end a word. Phrases never span a segment boundary.
WORD_DELIMITERS = " \t"
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
# Separates the phrase from its language in a key. It is a segment delimiter, so no phrase contains it.
KEY_SEPARATOR = "\n"

# Translation table that lowercases ASCII and maps both kinds of delimiter to bytes that are invalid in UTF-8.
WORD_END, PIECE_END = 0xFE, 0xFF
PHRASE_BYTES = np.arange(256, dtype=np.uint8)
PHRASE_BYTES[[*string.ascii_uppercase.encode()]] = [*string.ascii_lowercase.encode()]
PHRASE_BYTES[[*WORD_DELIMITERS.encode()]] = WORD_END
PHRASE_BYTES[[*SEGMENT_DELIMITERS.encode()]] = PIECE_END

NEVER = 255


@dataclass(frozen=True)
class Schedule:
    """Assignment of phrases to counting steps, up to ``last_step``.

    When a phrase reaches the frequency threshold, the next step is written to its two hash slots in
    ``reached``, unless they are already set. A longer phrase starts at the maximum step across the slots
    of its sub-phrases. Slots are write-once, so a phrase has the same start step in every task and step.

    Slot collisions can only start a count early or unnecessarily; the counts remain exact.
    If frequent phrases far outnumber the slots, every phrase is counted, still for one cycle each.
    """

    shards: int
    max_words: int
    bits: int
    reached: np.ndarray
    last_step: int

    @classmethod
    def for_words(cls, shards: int, max_words: int, bits: int) -> Self:
        """Create the initial schedule, in which only unigrams are active."""
        return cls(
            shards, max_words, bits, np.full(2**bits, NEVER, np.uint8), shards - 1
        )

    def extended(self, slot_mask: np.ndarray, step: int) -> Self:
        """Return a schedule that extends the phrases in ``slot_mask`` to longer ones, starting at ``step``."""
        new_slots = slot_mask & (self.reached == NEVER)
        if not new_slots.any():
            return self
        return replace(
            self,
            reached=np.where(new_slots, np.uint8(step), self.reached),
            last_step=step + self.shards - 1,
        )

    def active_phrases(
        self, lang: str, texts: pa.Array, step: int, bucket_bits: int
    ) -> Iterator[pa.Table]:
        """Yield counter tables covering every occurrence in ``texts`` of a phrase that is active in ``step``.

        The empty phrase occurs once per word and is counted in the same steps as the unigrams.
        """

        def build_counters(
            keys: pa.Array, hashes: np.ndarray, first_steps: np.ndarray, count: int = 1
        ) -> pa.Table:
            columns = {"key": keys, "uses": np.full(len(keys), count, np.int64)}
            bucket = (hashes >> (64 - bucket_bits)).astype(np.int32)
            return pa.table(
                columns
                | {"bucket": bucket, "last_step": first_steps + (self.shards - 1)}
            )

        words = TokenizedTexts(lang, texts)
        start_steps = np.zeros(len(words), np.uint8)
        min_start_step = max(step - self.shards + 1, 0)
        if min_start_step == 0:
            empty_key = pa.array([words.key_ending], pa.large_binary())
            yield build_counters(
                empty_key, hash_strings(empty_key), np.zeros(1, np.uint8), len(words)
            )
        for length, hashes in enumerate(words.phrase_hashes(self.max_words), 1):
            if len(
                positions := np.flatnonzero(
                    (start_steps >= min_start_step) & (start_steps <= step)
                )
            ):
                yield build_counters(
                    words.keys(positions, length),
                    hashes[positions],
                    start_steps[positions],
                )
            if length < self.max_words:
                extension_steps = reduce(
                    np.maximum,
                    map(self.reached.take, _hashes_to_slots(hashes, self.bits)),
                    start_steps,
                )
                start_steps = np.maximum(extension_steps[:-1], extension_steps[1:])
                start_steps |= words.ends_piece[: len(start_steps)] * np.uint8(NEVER)


def get_phrase_slots(
    lang: str, phrases: pa.Array, max_words: int, bits: int
) -> np.ndarray:
    """Return the schedule slot indices of the phrases with fewer than ``max_words`` words."""
    words = TokenizedTexts(lang, phrases)
    slots = [np.zeros(0, np.int64)]
    for length, hashes in enumerate(words.phrase_hashes(max_words - 1), 1):
        slots += _hashes_to_slots(
            hashes[words.offsets[:-1][np.diff(words.offsets) == length]], bits
        )
    return np.concatenate(slots)


class TokenizedTexts:
    """Texts in one language, tokenized without per-word copies. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(self, lang: str, texts: pa.Array) -> None:
        buffer, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts, *pa.array([".", ""], texts.type))
        )
        # Pad the buffer so that eight-byte reads of the last word stay in bounds.
        buffer = translate(
            np.append(buffer, np.frombuffer(b" " * 8, np.uint8)), PHRASE_BYTES
        )
        boundaries = np.flatnonzero(np.diff(buffer < WORD_END, prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()

        self.offsets = np.searchsorted(starts, text_offsets)
        self.key_ending = f"{KEY_SEPARATOR}{lang}".encode() + KEY_TERMINATOR
        self._words_and_gaps = from_byte_buffer(
            buffer, np.append(boundaries, len(buffer))
        )
        self._hashes = mix_hashes(
            self._word_hashes(buffer, starts, ends) ^ hash_strings(pa.array([lang]))
        )
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(buffer == PIECE_END))
        ] = True
        self.ends_piece = is_segment_start[1:]

    def __len__(self) -> int:
        return len(self._hashes)

    def phrase_hashes(self, max_words: int) -> Iterator[np.ndarray]:
        """Yield the hashes of all n-grams for each n from 1 to ``max_words``."""
        hashes = self._hashes
        for length in range(1, max_words + 1):
            hashes = (
                hashes
                if length == 1
                else mix_hashes(hashes[:-1] * 3 + self._hashes[length - 1 :])
            )
            yield hashes

    def keys(self, positions: np.ndarray, length: int) -> pa.Array:
        """Build the key of the ``length``-word phrase that starts at each position."""
        *separators, empty = pa.array(
            [*[b" "] * (length - 1), self.key_ending, b""], pa.large_binary()
        )
        words = (
            self._words_and_gaps.take(2 * (positions + offset))
            for offset in range(length)
        )
        return pc.binary_join_element_wise(
            *(part for pair in zip(words, separators) for part in pair), empty
        )

    def _word_hashes(
        self, buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. The rare words over 16 bytes are hashed in full."""
        windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
        lengths = (ends - starts).view(np.uint64)
        excess_bits = (8 - np.minimum(lengths, 8)) << 3
        prefixes, suffixes = (
            windows[positions] << excess_bits
            for positions in (starts, np.maximum(ends - 8, starts))
        )
        hashes = mix_hashes(mix_hashes(prefixes + lengths) + suffixes)
        long_indices = np.flatnonzero(lengths > 16)
        hashes[long_indices] = hash_strings(self._words_and_gaps.take(2 * long_indices))
        return hashes


def _hashes_to_slots(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    return [
        part.view(np.int64) for part in (hashes >> (64 - bits), hashes & (2**bits - 1))
    ]
