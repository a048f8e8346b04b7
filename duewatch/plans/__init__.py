"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by the jobs that apply them:
``job(spark, data_dir)`` reads the input tables in ``data_dir`` and returns the result.
Jobs that use persisted tables also take a ``warehouse``, defaulting to a scratch warehouse.
They read upstream layers from it, building any missing ones first.
"""
