"""Word shingle sets: hashed for candidate generation, and compared exactly for verification."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyflow.llm.words import (
    lengths_to_offsets,
    enumerate_runs,
    mix64,
    tokenize_whitespace,
)

# Number of shingle columns per matrix multiplication when computing a tile's intersection sizes.
_STRIPE = 4096


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words forms
    a single shingle. A text with no words has an empty set and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percentage from 1 to 100"
            )

    def _layout(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words with short texts zero-padded, shingle start offsets, and shingle counts per text."""
        pad_lengths = np.where(
            word_counts > 0, np.maximum(self.width - word_counts, 0), 0
        )
        padded = (
            np.insert(words, np.repeat(word_counts.cumsum(), pad_lengths), 0)
            if pad_lengths.any()
            else words
        )
        shingle_counts = np.maximum(word_counts + pad_lengths - self.width + 1, 0)
        skip_offsets = lengths_to_offsets(word_counts + pad_lengths - shingle_counts)[
            :-1
        ]
        return (
            padded,
            np.arange(shingle_counts.sum()) + np.repeat(skip_offsets, shingle_counts),
            shingle_counts,
        )

    def hashed_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as one flat array, with per-text offsets."""
        words = tokenize_whitespace(texts, lower=True)
        padded, starts, shingle_counts = self._layout(words.hashes(), words.counts)
        hashes = padded[: max(len(padded) - self.width + 1, 0)].copy()
        for position in range(1, self.width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[position : position + len(hashes)]
        hashes = mix64(hashes[starts])
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        first_indices = np.flatnonzero(is_first)
        return hashes[first_indices[:-1]], np.searchsorted(first_indices, offsets)

    def _exact_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (shingle id, text id) pairs sorted by shingle, with no risk of hash collisions."""
        tokenized = [text.lower().split() for text in texts]
        word_ids = (
            pd.factorize(
                np.array([word for words in tokenized for word in words], object)
            )[0]
            + 1
        )
        padded, starts, shingle_counts = self._layout(
            word_ids, np.fromiter(map(len, tokenized), np.int64)
        )
        shingle_ids = padded[starts]
        for position in range(1, self.width):
            shingle_ids = pd.factorize(
                shingle_ids * (len(word_ids) + 1) + padded[starts + position]
            )[0]
        return np.divmod(
            np.sort(
                pd.unique(shingle_ids * len(texts) + enumerate_runs(shingle_counts)[0])
            ),
            len(texts),
        )

    def compare(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise match mask and Jaccard similarities for a tile. Every text must have words."""
        shingle_ids, text_ids = self._exact_sets(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        columns = (is_shared.cumsum() - 1)[shingle_ids[shared_mask]]
        text_ids = text_ids[shared_mask]

        intersection = np.zeros((len(texts), len(texts)), np.int64)
        for start in range(0, is_shared.sum(), _STRIPE):
            stripe_slice = slice(*np.searchsorted(columns, [start, start + _STRIPE]))
            stripe = np.zeros(
                (len(texts), columns[stripe_slice][-1] - start + 1), np.float32
            )
            stripe[text_ids[stripe_slice], columns[stripe_slice] - start] = 1
            intersection += (stripe @ stripe.T).astype(np.int64)
        np.fill_diagonal(intersection, sizes)
        union = sizes[:, None] + sizes - intersection
        return 100 * intersection >= self.percent * union, intersection / union
