"""A hash index for word lookups in large vocabularies, using a third of the memory of a dict."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableloupe.llm.arrays import Texts, span_hashes
from tableloupe.llm.batches import split_texts


class WordIndex(NamedTuple):
    """An index of ``words`` by their sorted ``hashes``; ``places`` maps each hash to its position in ``words``."""

    words: pa.Array = pa.array([], pa.large_binary())
    hashes: np.ndarray = np.empty(0, np.uint64)
    places: np.ndarray = np.empty(0, np.int32)

    def extended(self, words: pa.Array) -> "WordIndex":
        """Return a new index with ``words`` appended."""
        hashes, order = _sorted_hashes(words)
        insert_at = np.searchsorted(self.hashes, hashes, "right")
        positions = np.insert(self.places, insert_at, len(self.words) + order)
        return WordIndex(
            pa.concat_arrays([self.words, words]),
            np.insert(self.hashes, insert_at, hashes),
            positions,
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the position of each word, or -1 if missing. On a hash collision, only the first word is found."""
        positions = np.full(len(words), -1)
        if len(self.words):
            hashes, order = _sorted_hashes(words)
            positions[order] = self.places.take(
                np.searchsorted(self.hashes, hashes), mode="clip"
            )
            positions[
                pc.not_equal(self.words.take(positions), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        return positions


def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chunks = map(Texts.of, split_texts(words, 1 << 16))
    hashes = [
        span_hashes(chunk.data, chunk.offsets[:-1], chunk.offsets[1:])
        for chunk in chunks
    ]
    hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
    order = np.argsort(hashes)
    return hashes.take(order), order
