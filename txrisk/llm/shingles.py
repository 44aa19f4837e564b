"""Represent texts as sets of 64-bit word shingle hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txrisk.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    extend_rolling_hash,
    offsets_to_row_indices,
    run_offsets,
    mix_hash,
    get_utf8_buffers,
)
from txrisk.llm.text import split_words

_HASH_BYTES = 8


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set i is `hashes[offsets[i]:offsets[i + 1]]`, sorted ascending and deduplicated."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.StringArray, shingle_size: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts. A text under `shingle_size` words yields one shingle, or none if blank."""
        words = split_words(pc.ascii_lower(texts))
        # Zero padding after each text stops shingles from crossing text boundaries and completes a short text's shingle.
        starts = words.offsets + shingle_size * np.arange(len(texts) + 1)
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        rolling_hashes = padded[: starts[-1]]
        for step in range(1, shingle_size):
            rolling_hashes = extend_rolling_hash(
                rolling_hashes, padded[step : starts[-1] + step]
            )

        n_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        hashes = mix_hash(rolling_hashes[concat_ranges(starts[:-1], n_shingles)])
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        run_boundaries = run_offsets(offsets_to_row_indices(offsets), hashes)
        return cls(
            hashes[run_boundaries[:-1]], np.searchsorted(run_boundaries, offsets)
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> ShingleSets:
        data, offsets = get_utf8_buffers(packed.cast(pa.binary()))
        return cls(data.view(np.uint64), offsets // _HASH_BYTES)

    def pack(self) -> pa.BinaryArray:
        return from_bytes(self.hashes, self.offsets * _HASH_BYTES, pa.binary())

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> list[str]:
        """Return a 128-bit hash of each set."""
        return [
            xxhash.xxh3_128_hexdigest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]
