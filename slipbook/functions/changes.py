"""Predicates for the slip change data capture (CDC) log.

Each event carries the full after-image of a slip. Events for a slip number are ordered by `seq`,
regardless of their timestamps, and rows with the same `seq` are duplicate deliveries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipbook.functions.slips import is_paid

# Operation codes in the `operacao` column.
INSERT = "I"
UPDATE = "U"
DELETE = "D"


def is_insert() -> Column:
    """Check whether the event inserts a slip."""
    return F.col("operacao") == INSERT


def is_update() -> Column:
    """Check whether the event updates a slip."""
    return F.col("operacao") == UPDATE


def is_delete() -> Column:
    """Check whether the event deletes a slip."""
    return F.col("operacao") == DELETE


def is_paid_after_change() -> Column:
    """Check whether the slip exists and has a payment date after the event."""
    return ~is_delete() & is_paid()
