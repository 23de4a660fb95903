"""Executor-side helpers for limiting the size of Arrow text batches and splitting text into words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ticketlake.llm.arrays import lengths_to_offsets, splitmix64

WHITESPACE = " \t\n\v\f\r"

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
ROW_BYTES = 64

_SHORT_WORD_BYTES = 40


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. An oversized text gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offset of each text. Null text is treated as empty."""
    values = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices between consecutive offsets."""
    offsets = offsets if len(offsets) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Word `i` is `data[edges[2 * i] : edges[2 * i + 1]]`."""

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def values(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the words at the given positions, or all words by default."""
        positions = np.arange(self.offsets[-1]) if positions is None else positions
        return slice_bytes(self.data, self.edges).take(2 * positions)

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Split the words at `positions` into consecutive groups sized by `lengths` and join each with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self.values(positions).cast(pa.binary())
        )
        return pc.binary_join(word_lists, b" ").view(pa.string())

    def coded(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the dictionary's 64-bit hashes and each word's index into them."""
        encoded = self.values().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word."""
        distinct_hashes, indices = self.coded()
        return distinct_hashes[indices]

    def chunk_hashes(self) -> np.ndarray:
        """Return alternative 64-bit word hashes without a dictionary, vectorized over 8-byte chunks of short words."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - self.edges[::2]
        chunks = np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = lengths.view(np.uint64) * 0x9E3779B97F4A7C15 ^ chunks[
            starts
        ] & masks.take(lengths, mode="clip")
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = splitmix64(hashes[pending]) ^ chunks[
                starts[pending] + offset
            ] & masks.take(remaining_bytes, mode="clip")
            pending = pending.compress(remaining_bytes > 8)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.values(pending).to_pylist()), np.uint64
        )
        return splitmix64(hashes)


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> Words:
    """Split texts on runs of the ASCII `separators`, which must include a space. Null text produces no words."""
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    lookup_table = bytes(chr(byte) not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return Words(data, edges, np.searchsorted(edges, offsets) // 2)
