"""Structured Streaming jobs that update warehouse tables as files arrive.

These jobs must not drop late data, so they cannot use watermarks to evict state, and Spark's state
store would grow unbounded on the executors. State is kept in tables instead. Each micro-batch
aggregates its rows, reads only earlier batches, and writes under its own batch number. A batch
replayed after a restart therefore overwrites its own output, so no data is lost or duplicated.

Each ``*_stream`` function returns a writer that can be started with any trigger. The ``stream_*``
jobs process all available data and return the table; when rerun on the same warehouse, they resume
from where they stopped.
"""
