"""Arrow batch helpers for text UDFs: size-bounded slicing and vectorised word operations in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` string bytes or list elements, never splitting a value."""
    offsets = value_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + slice_size, "right")) - 1,
            start + 1,
        )
        yield values.slice(start, stop - start)
        start = stop


def make_sliced_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``transform_factory`` once per task and applies the transform to each slice."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            yield from map(transform, iter_slices(batch, slice_size))

    # Marking the UDF nondeterministic is the only way to stop Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def value_offsets(values: pa.Array) -> np.ndarray:
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets of each text in that buffer."""
    offsets = value_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the run that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Reduce each run of ``values`` with ``ufunc``. Empty runs yield 0."""
    non_empty = offsets[:-1] < offsets[1:]
    result = np.zeros(len(non_empty), dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


NON_WHITESPACE_MASK = ~make_byte_mask(b" \t\n\v\f\r")


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts as byte ranges of ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        data, offsets = get_utf8_buffer(texts)
        return cls.marked(data, offsets, NON_WHITESPACE_MASK[data])

    @classmethod
    def marked(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> WordSpans:
        """Build spans from the maximal runs of bytes set in ``word_mask``, splitting at text boundaries."""
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(word_mask & ~is_continuation[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._eight_bytes(self.starts, self.ends))
            + lengths.astype(np.uint64) * _GOLDEN_RATIO
        )

        long_words = np.flatnonzero(lengths > 8)
        chunk_offsets = sizes_to_offsets((lengths[long_words] - 1) // 8)
        word_idx = owners(chunk_offsets)
        chunk_idx = np.arange(1, chunk_offsets[-1] + 1) - chunk_offsets[word_idx]
        chunk_hashes = mix64(
            self._eight_bytes(
                self.starts[long_words][word_idx] + 8 * chunk_idx,
                self.ends[long_words][word_idx],
            )
        )
        hashes[long_words] += reduce_runs(
            np.add,
            mix64(chunk_hashes + chunk_idx.astype(np.uint64) * _GOLDEN_RATIO),
            chunk_offsets,
            np.uint64,
        )
        return mix64(hashes)

    def prefix_hashes(self, lengths: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield the hashes of all word prefixes for each prefix length in ``lengths`` (at most 7 bytes)."""
        first_chunks = self._eight_bytes(self.starts, self.ends)
        return (
            mix64(first_chunks & _LOW_BYTE_MASKS[length] | np.uint64(length << 56))
            for length in lengths
        )

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
