"""Pack many small numeric records into a few binary rows per bucket, instead of shuffling one row each.

Spark's per-row overhead is many times the cost of such a record, and packed columns compress far better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def get_bucket_ids(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket id of each key, matching Spark's `pmod`."""
    return keys % buckets


def pack_records(
    buckets: np.ndarray, cluster_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per `bucket`, with its record count (`records`) and each 64-bit column packed as bytes.

    Records are clustered by `cluster_keys` within each bucket to improve compression.
    """
    sort_indices = np.argsort(buckets << 32 | cluster_keys & 0xFFFFFFFF)
    buckets = buckets[sort_indices]
    boundaries = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    offsets = pa.py_buffer((np.r_[0, boundaries[1:]] * 8).astype(np.int32))
    packed_columns = {
        name: pa.Array.from_buffers(
            pa.binary(),
            len(boundaries[1:]),
            [None, offsets, pa.py_buffer(values[sort_indices])],
        )
        for name, values in columns.items()
    }
    return pa.table(
        {
            "bucket": buckets[boundaries[:-1]],
            "records": np.diff(boundaries),
            **packed_columns,
        }
    )


def unpack_column(packs: pa.Table, name: str) -> np.ndarray:
    """Unpack one column from all packs into a flat int64 array."""
    return np.frombuffer(b"".join(packs[name].to_pylist()), np.int64)
