"""Deterministic train/test splits and cross-validation folds for shipments.

Assignments are based on a hash of the shipment ID. ``randomSplit`` and ``rand`` depend on
partitioning and row order, so a task retry or a different cluster could change a shipment's split.
"""

from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, md5, pmod, substring, when, xxhash64

from duewatch.settings import SEED, TRAIN_PERCENT


def _id_hash() -> Column:
    """Hash the ID using the first eight hex digits of its MD5, reproducible in any SQL engine."""
    return conv(substring(md5("shipment_id"), 1, 8), 16, 10).cast("bigint")


def in_training_set() -> Column:
    """True for the fixed training split: the same 80% of shipments in every run."""
    return _id_hash() % 100 < TRAIN_PERCENT


def in_random_training_set(seed: int = SEED) -> Column:
    """True for the training rows of a seeded random split, independent of the fixed split."""
    return pmod(xxhash64(lit(seed), "shipment_id"), lit(100)) < TRAIN_PERCENT


def split_column(is_train: Column) -> Column:
    """Return the ``split`` column: train where the condition is true, else test."""
    return when(is_train, "train").otherwise("test").alias("split")


def cv_fold(n_folds: int) -> Column:
    """Return the shipment's zero-based cross-validation fold."""
    return (_id_hash() % n_folds).cast("int")
