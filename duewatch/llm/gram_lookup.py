"""Sum each text's n-gram gains using a lookup table that is too large to broadcast.

Both sides are bucketed by key. Each batch's keys are shuffled as one array per bucket, because
a row per key would cost more than the lookup itself. Partial sums are returned the same way.
The table should hold rare n-grams to avoid skew: all occurrences of a key go to the same bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, size

from duewatch.llm.batches import runs, values
from duewatch.llm.frames import total

# Target number of keys per bucket, counting both the texts and the lookup table.
KEYS_PER_BUCKET = 1_000_000

# Each batch is identified by the ID of its first row.
_REQUEST_SCHEMA = (
    "batch bigint, bucket bigint, rows binary, lengths binary, keys binary"
)
_RESPONSE_SCHEMA = "batch bigint, rows binary, sums binary"


def sum_gains(texts: DataFrame, gains: DataFrame) -> DataFrame:
    """Return the total ``gain`` for each ``row`` that has ``keys``. Unmatched keys contribute 0.

    ``key`` must be unique in ``gains``. A key repeated within a row counts once per occurrence.
    """
    n_buckets = (total(texts, size("keys")) + gains.count()) // KEYS_PER_BUCKET + 1
    requests = texts.mapInArrow(
        partial(_build_lookup_requests, n_buckets), _REQUEST_SCHEMA
    ).groupBy("bucket")
    bucketed_gains = gains.withColumn("bucket", pmod("key", lit(n_buckets))).groupBy(
        "bucket"
    )
    responses = requests.cogroup(bucketed_gains).applyInArrow(
        _lookup_gains, _RESPONSE_SCHEMA
    )
    return responses.groupBy("batch").applyInArrow(
        _merge_partial_sums, "row bigint, gain double"
    )


def _build_lookup_requests(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one request per batch and bucket, containing row IDs, per-row key counts and keys."""
    for batch in batches:
        batch_id = batch["row"][0].as_py()
        keys = batch["keys"].flatten().to_numpy()
        row_ids = np.repeat(
            batch["row"].to_numpy(), batch["keys"].value_lengths().to_numpy()
        )
        buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        requests = []
        for start, end in runs(buckets[order]):
            idx = order[start:end]
            rows, lengths = np.unique(row_ids[idx], return_counts=True)
            arrays = (
                rows,
                lengths.astype(np.int32),
                keys[idx[row_ids[idx].argsort(kind="stable")]],
            )
            requests.append(
                (batch_id, int(buckets[idx[0]]), *(array.tobytes() for array in arrays))
            )
        if requests:
            columns = list(zip(*requests))
            yield pa.record_batch(
                columns, ["batch", "bucket", "rows", "lengths", "keys"]
            )


def _lookup_gains(asked: pa.Table, known: pa.Table) -> pa.Table:
    def deserialize(column: str, dtype: type = np.int64) -> np.ndarray:
        return np.frombuffer(b"".join(values(asked[column])), dtype)

    key_indices = pd.Index(known["key"].to_numpy()).get_indexer(deserialize("keys"))
    gains = np.append(known["gain"].to_numpy(), 0.0)[key_indices]
    lengths = deserialize("lengths", np.int32)
    sums = np.add.reduceat(gains, np.cumsum(lengths) - lengths)
    ends = np.cumsum(
        [len(row_bytes) // 8 for row_bytes in values(asked["rows"])], dtype=np.intp
    )
    serialized_sums = pa.array(
        [part.tobytes() for part in np.split(sums, ends)[:-1]], pa.binary()
    )
    return pa.table(
        {"batch": asked["batch"], "rows": asked["rows"], "sums": serialized_sums}
    )


def _merge_partial_sums(answered: pa.Table) -> pa.Table:
    row_indices, row_ids = pd.factorize(
        np.frombuffer(b"".join(values(answered["rows"])), np.int64)
    )
    partial_sums = np.frombuffer(b"".join(values(answered["sums"])), np.float64)
    return pa.table({"row": row_ids, "gain": np.bincount(row_indices, partial_sums)})
