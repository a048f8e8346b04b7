"""Column expressions for shipment lateness, status and calendar features."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, dayofweek, lit, month

from duewatch.functions.values import all_not_null
from duewatch.settings import PEAK_MONTHS, WEEKEND_DAYS


def is_labelled() -> Column:
    """True if the outcome is known, meaning both delivery dates are non-null."""
    return all_not_null("actual_delivery_date", "expected_delivery_date")


def is_late() -> Column:
    """True if delivered after the expected date; null if the outcome is unknown."""
    return col("actual_delivery_date") > col("expected_delivery_date")


def late_label() -> Column:
    """Return the integer label column ``is_late``."""
    return is_late().cast("int").alias("is_late")


def delay_days() -> Column:
    """Return the days from expected to actual delivery, negative if early."""
    return datediff("actual_delivery_date", "expected_delivery_date")


def delivered_before_order() -> Column:
    """True if delivery precedes the order date (invalid data); false if either date is null."""
    return coalesce(col("actual_delivery_date") < col("order_date"), lit(False))


def is_cancelled() -> Column:
    """True only if the status is exactly ``Cancelled``; false for a null status."""
    return col("delivery_status").eqNullSafe("Cancelled")


def is_open() -> Column:
    """True if a shipment is neither delivered nor cancelled."""
    return col("actual_delivery_date").isNull() & ~is_cancelled()


def is_weekend() -> Column:
    """Return 1 if the expected delivery date is a Saturday or Sunday, else 0."""
    return dayofweek("expected_delivery_date").isin(*WEEKEND_DAYS).cast("int")


def is_peak_season() -> Column:
    """Return 1 if ordered in the peak season, else 0."""
    return month("order_date").isin(*PEAK_MONTHS).cast("int")


def is_delete() -> Column:
    """True for a delete record in the change feed."""
    return col("change_type") == "delete"


def is_delivery_event() -> Column:
    """True for a change feed record that reports a delivery with a known outcome."""
    return ~is_delete() & (col("delivery_status") == "Delivered") & is_labelled()
