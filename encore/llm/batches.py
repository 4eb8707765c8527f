"""Arrow and NumPy helpers for processing batches of text on executors."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.expressions import text_or_empty

# Process texts in slices of about this size to bound task memory and improve CPU cache locality.
SLICE_BYTES = 2**20


def sanitized_text() -> Column:
    """Return the text column with nulls as empty strings and malformed UTF-8 replaced, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice can exceed ``target_size`` only by its last item."""
    starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // target_size)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise retain each step's peak allocation."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES``. If there are several, release memory before and after iterating."""
    chunks = list(
        slice_by_size(pc.binary_length(texts).to_numpy().astype(np.int64), SLICE_BYTES)
    )
    if len(chunks) > 1:
        release_memory()
    yield from chunks
    if len(chunks) > 1:
        release_memory()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    return (batch[chunk] for batch in batches for chunk in slice_texts(batch["text"]))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_texts(texts)])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitized_text())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of ``flatten_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.Array:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def normalize_texts(texts: pa.Array, separators: str) -> pa.Array:
    """Lowercase the texts and replace each character in ``separators`` (ASCII only) with a space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return to_string_array(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
    )


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first item and each item that differs from the previous one in any key."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, so that combining the result with another hash by addition is order-sensitive."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word.
        owners: The index of the text containing each word.
        counts: The word count of each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]


def gram_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, offsets: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram at the ascending ``offsets`` from each word, and flag those that lie within a single text."""
    offsets = list(offsets)
    num_ngrams = max(len(hashes) - offsets[-1], 0)
    ngram_hashes = np.full(num_ngrams, offsets[-1] + 1, np.uint64)
    for offset in offsets:
        ngram_hashes = mix_hashes(ngram_hashes + hashes[offset : offset + num_ngrams])
    return ngram_hashes, text_ids[:num_ngrams] == text_ids[offsets[-1] :]
