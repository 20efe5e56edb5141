"""Vectorized NumPy tokenization and hashing for batches of texts, avoiding per-word Python loops."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * length) - 1 for length in range(_LANE_BYTES + 1)], np.uint64
)
# Words longer than this are rare enough to be hashed individually.
_MAX_VECTORIZED_WORD_BYTES = 32


def _build_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


_WHITESPACE_TO_SPACE = _build_separator_table(whitespace.encode())
_PUNCTUATION_TO_SPACE = _build_separator_table(
    bytes(code for code in range(128) if chr(code) not in ascii_letters + digits)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return prefix sums from 0: the start offset of each run, followed by the end of the last one."""
    return np.cumulative_sum(lengths, include_initial=True)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the lengths of consecutive runs."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of values. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


@dataclass(frozen=True)
class WordSpans:
    """Byte spans in ``data`` for the words of a batch of texts. Text ``i`` starts at word ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` bytes."""
        starts = self.starts
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=1
        )
        hashes = lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        hashes += lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _MAX_VECTORIZED_WORD_BYTES, _LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending]) ^ lane
            pending = pending[remaining_bytes > _LANE_BYTES]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : starts[i] + lengths[i]]
            )
        return mix64(hashes)


def _tokenize(texts: Sequence[bytes], translation_table: bytes) -> WordSpans:
    data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, text_starts),
    )


def tokenize_whitespace(texts: Sequence[bytes], *, lower: bool = False) -> WordSpans:
    """Split texts on ASCII whitespace, optionally lowercasing A-Z."""
    return _tokenize(
        texts, _WHITESPACE_TO_SPACE.lower() if lower else _WHITESPACE_TO_SPACE
    )


def tokenize_alphanumeric(texts: Sequence[bytes]) -> WordSpans:
    """Split texts into lowercased runs of Unicode letters, marks and numbers."""
    lowercased = pc.utf8_lower(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    normalized = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return _tokenize(
        normalized.view(pa.large_binary()).to_pylist(), _PUNCTUATION_TO_SPACE
    )
