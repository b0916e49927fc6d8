"""Allow or block URLs using a sort-merge range join against a rules table.

The join key is the host with its user info, port and trailing dot removed and its labels reversed, so
``www.example.net:80`` becomes ``net.example.www.``. A host and its subdomains form the interval of keys prefixed
by the host's key. Intervals are either nested or disjoint, so URLs and rules are sorted together by key and matched
in one sweep with a stack of active rules. Neither side is broadcast, so there can be as many rules as URLs.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.llm.results import get_unused_column_name, with_struct_fields
from pitwall.session import get_shuffle_partitions
from pitwall.sources.storage import ship_library

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PORT_PATTERN = r":[0-9]*\z"
_RANGE_KEY_TYPE = "struct<key: string, spread: bigint>"
_SAMPLES_PER_RANGE = 20

# URLs are salted with a 32-bit hash (the "spread" column). Rules use this salt to sort before all URLs of their host.
_MIN_SALT = -(2**32)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` as a string, and its ``verdict`` to ``pages`` (page_id, url).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path; a null path is treated as empty and matches any path. The longest rule wins, with
    ties going to the longer host, then to "block". Rules without a host or verdict are ignored.

    If no rule matches the raw URL, ``rule`` is null and the verdict falls back to ``canonical_rule``, then ``default``.
    Canonical matching strips the user info, port and trailing dot from the host and treats an empty path as ``/``.
    All input rows are preserved, including duplicates, and empty input yields empty output.
    """
    ship_library(pages.sparkSession)
    url = text_or_empty("url")
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    salt = F.hash("page_id", url).cast("bigint")
    urls = pages.select(F.struct("*"), host, path, salt).toDF(
        "page", "host", "path", "spread"
    )
    urls = urls.withColumn("key", _key(F.col("host")))
    rule_host = _lower_ascii(text_or_empty("host"))
    rule_intervals = rules.filter(
        (_key(rule_host) != ".") & F.col("verdict").isNotNull()
    ).select(
        rule_host.alias("host"),
        text_or_empty("path").alias("path"),
        _key(rule_host).alias("key"),
        F.lit(_MIN_SALT).alias("spread"),
        "verdict",
    )

    # "/" sorts directly after ".", so this is the exclusive upper bound of a rule's interval.
    get_partition_id = _build_range_partitioner(urls)
    interval_end = F.concat(F.left("key", F.length("key") - 1), F.lit("/"))
    overlapping_partitions = F.sequence(
        get_partition_id("key", "spread"), get_partition_id(interval_end, "spread")
    )
    combined_df = urls.withColumn(
        "range", get_partition_id("key", "spread")
    ).unionByName(
        rule_intervals.withColumn("range", F.explode(overlapping_partitions)),
        allowMissingColumns=True,
    )
    sorted_df = (
        combined_df.repartitionById(get_shuffle_partitions(pages.sparkSession), "range")
        .sortWithinPartitions("key", "spread", "host")
        .select("page", "host", "path", "key", "verdict")
    )
    schema = (
        sorted_df.withColumnRenamed("key", "rule")
        .schema.toNullable()
        .add("canonical_rule", "string")
    )
    verdicts_df = sorted_df.mapInArrow(_sweep_sorted_batches, schema)
    results = F.struct(
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
        "canonical_rule",
    )
    temp_col = get_unused_column_name(pages)
    return with_struct_fields(
        verdicts_df.select("page.*", results.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _key(host: Column) -> Column:
    canonical_host = F.rtrim(
        F.regexp_replace(F.substring_index(host, "@", -1), _PORT_PATTERN, ""),
        F.lit("."),
    )
    return F.concat(
        F.array_join(F.reverse(F.split(canonical_host, r"\.")), "."), F.lit(".")
    )


def _build_range_partitioner(
    urls: DataFrame,
) -> Callable[[Column | str, Column | str], Column]:
    """Return a function that maps a key and salt to a shuffle partition ID, balancing URLs across partitions.

    Range boundaries come from a bounded sample and may fall within a host, so skewed hosts are split too.
    """
    num_partitions = get_shuffle_partitions(urls.sparkSession)
    fraction = min(num_partitions * _SAMPLES_PER_RANGE / max(urls.count(), 1), 1.0)
    sample = sorted(
        map(tuple, urls.select("key", "spread").sample(fraction, seed=0).collect())
    )
    bounds = [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]
    keys, salts = (F.lit([bound[i] for bound in bounds]) for i in range(2))
    bounds_array = F.arrays_zip(keys, salts).cast(f"array<{_RANGE_KEY_TYPE}>")
    steps = F.lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])

    def get_partition_id(key: Column | str, salt: Column | str) -> Column:
        """Count the boundaries at or below the salted key using binary search."""
        salted_key = F.struct(key, salt).cast(_RANGE_KEY_TYPE)

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(bounds_array, index + step) <= salted_key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return get_partition_id


@dataclass
class _HostRules:
    """The rules for one host, stored as a mapping from path prefix to verdict."""

    key: str
    name: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, host: str, path: str) -> Iterator[tuple[str, str]]:
        if host == self.name or host.endswith(f".{self.name}"):
            prefixes = (path[:length] for length in self.path_lengths)
            yield from (
                (self.name + prefix, self.verdicts[prefix])
                for prefix in prefixes
                if prefix in self.verdicts
            )


def _match_rule(
    stack: list[_HostRules], key: str, host: str, path: str
) -> tuple[str | None, str | None, str | None]:
    """Return the rule matching the raw URL, the verdict, and the rule matching the canonical URL."""

    def find_longest_match(*host_and_path: str) -> tuple[str | None, str | None]:
        matches = (
            match
            for host_rules in reversed(stack)
            for match in host_rules.fitting(*host_and_path)
        )
        return max(matches, key=lambda match: len(match[0]), default=(None, None))

    canonical, (rule, verdict) = (
        ".".join(key.split(".")[-2::-1]),
        path or "/",
    ), find_longest_match(host, path)
    canonical_rule, canonical_verdict = (
        (rule, verdict) if canonical == (host, path) else find_longest_match(*canonical)
    )
    return rule, canonical_verdict if rule is None else verdict, canonical_rule


def _sweep_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in key order. The stack holds the hosts whose intervals contain the current key."""
    stack: list[_HostRules] = []
    for batch in batches:
        results = []
        for key, host, path, verdict in zip(
            *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                results.append(
                    _match_rule(stack, key, host, path) if stack else (None, None, None)
                )
                continue
            if not stack or stack[-1].name != host:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)
        if results:
            urls = batch.filter(batch["verdict"].is_null()).select(
                ["page", "host", "path"]
            )
            result_columns = [pa.array(column, pa.string()) for column in zip(*results)]
            yield pa.record_batch(
                [*urls.columns, *result_columns],
                [*urls.column_names, "rule", "verdict", "canonical_rule"],
            )
