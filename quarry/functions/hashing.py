"""Seeded, partition-independent ordering keys for sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(id_col: Column, seed: int | str = 42) -> Column:
    """Lower-case hex md5 of '<seed>:<decimal id>', e.g. md5('42:10000000003').

    Sorting by this key, then by id, gives a repeatable pseudo-random order
    that does not depend on partitioning or input order.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
