"""URL allowlists and blocklists, implemented as a sort-merge range join.

Reversing the labels of `www.example.com` gives the key `com.example.www.`, so a domain and its subdomains form the
interval of keys prefixed by the domain's key. Any two such intervals are nested or disjoint. When rules and URLs are
sorted together, a single scan therefore only needs a stack of the rules whose intervals contain the current key.

Keys are range-partitioned evenly, splitting hot hosts if necessary, and each rule is replicated to the partitions its
interval overlaps. Neither side is broadcast, and a task holds only the rules for domains enclosing its current key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.frames import passthrough_struct
from wordcast.llm.urls import (
    extract_host,
    lower_ascii,
    extract_path,
    sample_range_bounds,
    range_partition_id,
)

VERDICTS = ("allow", "block")

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to each (page_id, url) row.

    A (host, path, verdict) rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence; ties go to the longer host, then to `block`. If no rule matches, `rule` is null and
    the verdict is `default`.

    Each input row produces one output row, including duplicates. A null URL, or one without `://`, has an empty host
    and path. A rule with a null path matches every path, and rules without a host or a valid verdict are ignored.
    Other columns pass through unless their names collide with an added column. URLs are never truncated, and empty
    input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    key = _reverse_host(extract_host("url"))
    salted_key = F.concat(key, F.lit(" "), F.hex(F.xxhash64("page_id", "url")))
    bounds = sample_range_bounds(pages, salted_key)
    urls = pages.select(
        passthrough_struct(pages, _OUTPUT_COLUMNS),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        key.alias("key"),
        range_partition_id(salted_key, bounds).alias("slice"),
    )
    merged = (
        urls.unionByName(_rule_intervals(rules, bounds), allowMissingColumns=True)
        .repartitionById(len(bounds) + 1, F.col("slice"))
        .sortWithinPartitions("key", F.col("verdict").asc_nulls_last())
    )
    output_schema = merged.select(
        "row", "host", "path", F.col("verdict").alias("rule"), "verdict"
    ).schema.toNullable()
    return merged.mapInArrow(_match_sorted_urls, output_schema).select(
        "row.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rule_intervals(rules: DataFrame, bounds: list[str]) -> DataFrame:
    """Replicate each rule to every partition that its key interval overlaps.

    The interval's upper bound is the key with its trailing `.` replaced by `/`.
    """
    host = lower_ascii("host")
    keyed_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        host.alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
        _reverse_host(host).alias("key"),
    )
    end_key = F.regexp_replace("key", r"\.\z", "/")
    return keyed_rules.withColumn(
        "slice",
        F.explode(
            F.sequence(
                range_partition_id("key", bounds), range_partition_id(end_key, bounds)
            )
        ),
    )


class _Rule(NamedTuple):
    """A URL rule. Fields are ordered so that the greatest matching tuple takes precedence."""

    length: int = -1
    host_length: int = 0
    verdict: str | None = None
    name: str | None = None


class _HostRules:
    """The rules for a single host, indexed by path prefix."""

    def __init__(self, key: str):
        self.key = key
        self._by_path: dict[str, _Rule] = {}
        self._path_lengths: set[int] = set()

    def add(self, host: str, path: str, verdict: str) -> None:
        rule = _Rule(len(host) + len(path), len(host), verdict, host + path)
        self._by_path[path] = max(rule, self._by_path.get(path, rule))
        self._path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[_Rule]:
        return filter(
            None, (self._by_path.get(path[:length]) for length in self._path_lengths)
        )


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the best matching rule for each URL in a sorted partition. Rows with a non-null verdict are rules."""
    stack: list[_HostRules] = []
    for batch in batches:
        best_rules = []
        for key, host, path, verdict in zip(
            *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                best_rules.append(
                    max(
                        (
                            rule
                            for host_rules in stack
                            for rule in host_rules.fitting(path)
                        ),
                        default=_Rule(),
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key))
            stack[-1].add(host, path, verdict)
        yield (
            batch.filter(batch["verdict"].is_null())
            .select(["row", "host", "path"])
            .append_column(
                "rule", pa.array([rule.name for rule in best_rules], pa.string())
            )
            .append_column(
                "verdict", pa.array([rule.verdict for rule in best_rules], pa.string())
            )
        )
