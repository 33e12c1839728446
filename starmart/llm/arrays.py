"""Vectorized helpers for tokenizing and hashing text without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# (lead byte, sequence length) of the UTF-8 ranges for Latin-1 and general punctuation and symbols.
_PUNCTUATION_BLOCKS = ((0xC2, 2), (0xE2, 3))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_local_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its list, given the list lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split a flat array into slices of the given lengths and return the raw bytes of each."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pack_table(table: pa.Table) -> bytes:
    """Serialize a numeric table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_columns(payloads: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize ``pack_table`` payloads into concatenated columns, each in its widest type."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in payloads
    ]
    combined = pa.concat_tables(tables, promote_options="permissive")
    return [column.to_numpy() for column in combined.columns]


def get_utf8_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and zero-based offsets of a string array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    data_slice = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data_slice, offsets.astype(np.int64) - offsets[0]


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width``-byte little-endian integer at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span, in 8-byte chunks."""
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * counts_to_local_indices(chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    values = (
        sliding_byte_windows(data, 8)[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = mix64(mix64(values) + remaining.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(hashes, counts_to_offsets(chunk_counts)[:-1])


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty string."""
    data, offsets = get_utf8_buffers(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), np.diff(
        counts_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def normalize_word_bytes(
    texts: pa.StringArray, *, digits: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return buffers like ``get_utf8_buffers``, but lowercased and with non-word bytes zeroed.

    Each text is padded with two zero bytes at both ends.
    """
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise("  ", pc.utf8_lower(texts), "  ", "")
    )
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26)
    if digits:
        is_word_byte |= data - ord("0") < 10
    for lead_byte, length in _PUNCTUATION_BLOCKS:
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return data * is_word_byte, offsets
