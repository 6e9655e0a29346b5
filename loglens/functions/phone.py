"""Labels derived from the first three digits of a phone number."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province label of a phone by its 3-digit prefix; every other prefix is 'other'.
PROVINCE_BY_PREFIX = {"134": "shanghai", "137": "shanxi", "186": "gansu"}
DEFAULT_PROVINCE = "other"

# Output bucket of a phone by its 3-digit prefix; every other prefix goes to bucket 4.
BUCKET_BY_PREFIX = {"134": 0, "135": 0, "136": 0, "137": 1, "138": 2, "139": 3}
DEFAULT_BUCKET = 4


def prefix_lookup(phone: Column, mapping: Mapping, default) -> Column:
    """Looks up the phone's first three characters in ``mapping``; misses give ``default``.

    A null phone stays null. Phones shorter than three characters get the default.
    """
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    table = F.create_map(*pairs)
    found = F.try_element_at(table, F.substring(phone, 1, 3))
    return F.when(phone.isNotNull(), F.coalesce(found, F.lit(default)))


def province_of(phone: Column, mapping: Mapping = PROVINCE_BY_PREFIX, default: str = DEFAULT_PROVINCE) -> Column:
    """Province label of a phone: shanghai, shanxi, gansu or other by its prefix."""
    return prefix_lookup(phone, mapping, default)


def bucket_of(phone: Column, mapping: Mapping = BUCKET_BY_PREFIX, default: int = DEFAULT_BUCKET) -> Column:
    """Output bucket 0-4 of a phone by its prefix."""
    return prefix_lookup(phone, mapping, default).cast("int")
