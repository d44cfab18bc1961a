"""URL parsing, and helpers for range-partitioning a table by URL components."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.operators.joins import shuffle_partition_count

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLED_KEYS_PER_PARTITION = 50


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is none."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(
        F.make_valid_utf8(F.coalesce(url, F.lit(""))), _HOST_AND_PATH_PATTERN, group
    )


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sample_range_bounds(df: DataFrame, key: Column) -> list[str]:
    """Return ascending key bounds that split `df` into balanced ranges, roughly one per shuffle partition.

    The bounds come from a fixed-size sample per partition, which only affects row placement. Unlike those of
    `repartitionByRange`, they are available to the caller, so other rows can be routed to the matching partitions.
    """
    keys = df.select(key.alias("key"))
    sample_size = _SAMPLED_KEYS_PER_PARTITION * shuffle_partition_count(df.sparkSession)
    sample = (
        keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
        .toArrow()["key"]
        .sort()
    )
    return sorted(
        set(
            sample[_SAMPLED_KEYS_PER_PARTITION::_SAMPLED_KEYS_PER_PARTITION].to_pylist()
        )
    )


def range_partition_id(key: Column | str, bounds: list[str]) -> Column:
    """Return the key's partition id, which is the number of bounds less than or equal to it."""

    @F.arrow_udf("int")
    def bisect(keys: pa.Array) -> pa.Array:
        partition_ids = np.searchsorted(
            np.array(bounds, object), keys.to_numpy(zero_copy_only=False), side="right"
        )
        return pa.array(partition_ids, pa.int32())

    return bisect(key)
