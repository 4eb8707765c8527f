"""Find shingles shared between sets by shuffling compressed postings.

Shuffling one row per (set, shingle) pair takes several times the space of the source text. Postings are instead
packed into one binary packet per hash bucket and slice of sets, at about six bytes per posting.

Within a bucket, shingles are identified by a 40-bit key. Colliding shingles have their posting lists merged, so
overlap is very rarely overestimated and never missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from encore.llm.batches import changes, release_memory, slice_by_size
from encore.parallel import get_shuffle_partitions, compute_partition_count

# Approximate number of postings per bucket, and the number a task unpacks at once.
_POSTINGS_PER_SLICE = 2**19

_KEY_BITS = 40


def count_shared_shingles(shingle_sets: DataFrame, postings: int) -> DataFrame:
    """Count each ``node``'s shingles by document frequency (``holders``) and minimum containing node (``low``).

    ``shingle_sets`` has ``node`` and ``shingles`` columns, with about ``postings`` shingles in total. Shingles that
    occur in only one set are excluded. The output is partially aggregated: sum ``count`` over otherwise equal rows.
    """
    num_buckets = max(
        compute_partition_count(postings, _POSTINGS_PER_SLICE),
        get_shuffle_partitions(shingle_sets.sparkSession),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["shingles"]).to_numpy().astype(np.int64)
            for chunk in slice_by_size(sizes, _POSTINGS_PER_SLICE):
                nodes = np.repeat(batch["node"][chunk].to_numpy(), sizes[chunk])
                yield _pack_postings(
                    nodes, batch["shingles"][chunk].flatten().to_numpy(), num_buckets
                )
        release_memory()

    packets = shingle_sets.select("node", "shingles").mapInArrow(
        pack, "bucket long, postings long, packet binary"
    )
    return packets.groupBy("bucket").applyInArrow(
        _count_shared, "node long, holders long, low long, count long"
    )


def _pack_postings(
    nodes: np.ndarray, shingles: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (shingles >> _KEY_BITS) % num_buckets
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    starts = np.flatnonzero(changes(bucket_ids[order]))
    packets = []
    for indices in np.split(order, starts)[1:]:
        values = np.stack(
            [
                shingles[indices] & (2**_KEY_BITS - 1),
                np.diff(nodes[indices], prepend=0),
            ],
            axis=1,
        )
        # Transpose into byte planes so that always-zero bytes are contiguous and compress to almost nothing.
        packets.append(
            pa.compress(values.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
        )
    columns = [
        bucket_ids[order[starts]],
        np.diff(starts, append=len(order)),
        pa.array(packets, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "postings", "packet"])


def _iter_postings(packets: pa.Table) -> Iterator[np.ndarray]:
    """Yield posting keys and nodes one slice at a time, since a single shingle may occur in very many sets."""
    sizes = packets["postings"].to_numpy()
    for chunk in slice_by_size(sizes, _POSTINGS_PER_SLICE):
        yield np.hstack(
            list(
                map(
                    _unpack_postings,
                    packets["packet"][chunk].to_pylist(),
                    sizes[chunk].tolist(),
                )
            )
        )


def _unpack_postings(packet: bytes, postings: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packet, 16 * postings, "zstd"), np.uint8
    ).reshape(16, postings)
    keys, node_deltas = np.ascontiguousarray(byte_planes.T).view(np.int64).T
    return np.stack([keys, np.cumsum(node_deltas)])


def _aggregate_by_key(
    keys: np.ndarray, doc_freqs: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the distinct keys in ascending order, with each key's total document frequency and minimum node."""
    order = np.argsort(keys)
    starts = np.flatnonzero(changes(keys[order]))
    totals = np.add.reduceat(doc_freqs[order], starts)
    min_nodes = np.minimum.reduceat(nodes[order], starts)
    return np.stack([keys[order[starts]], totals, min_nodes])


def _count_shared(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packets = pa.Table.from_batches(list(bucket))
    partial_stats = [
        _aggregate_by_key(keys, np.ones_like(keys), nodes)
        for keys, nodes in _iter_postings(packets)
    ]
    key_stats = _aggregate_by_key(*np.hstack(partial_stats))
    shared_keys, doc_freqs, min_nodes = key_stats[:, key_stats[1] > 1]
    if not len(shared_keys):
        return
    for keys, nodes in _iter_postings(packets):
        indices = np.searchsorted(shared_keys, keys) % len(shared_keys)
        is_shared = shared_keys[indices] == keys
        rows = np.stack(
            [
                nodes[is_shared],
                doc_freqs[indices[is_shared]],
                min_nodes[indices[is_shared]],
            ]
        )
        rows = rows[:, np.lexsort(rows)]
        starts = np.flatnonzero(changes(*rows))
        columns = [
            *(column[starts] for column in rows),
            np.diff(starts, append=rows.shape[1]),
        ]
        yield pa.record_batch(columns, ["node", "holders", "low", "count"])
