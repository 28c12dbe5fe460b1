"""Seeded hash buckets for reproducible splits that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_BUCKETS = 10000


def hash_bucket(id_str: Column | str, seed: int = DEFAULT_SEED, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of an id: the first 8 hex digits of MD5('<seed>:' + id), unsigned, modulo buckets.

    The id is taken as a string (UTF-8 bytes). The bucket depends on the id alone, so a
    document's side never changes with row order, partitioning or other documents.
    """
    id_str = F.col(id_str) if isinstance(id_str, str) else id_str
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_str.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("bigint")
