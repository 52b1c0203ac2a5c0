"""Identifier handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
"""Canonical 8-4-4-4-12 hexadecimal UUID text."""


def uuid_text(value: Column) -> Column:
    """Canonical lower-case UUID text, or NULL when ``value`` is not a UUID.

    UUIDs compare without regard to letter case, so both sides of a UUID
    comparison go through this function.
    """
    return F.when(value.rlike(UUID_PATTERN), F.lower(value))
