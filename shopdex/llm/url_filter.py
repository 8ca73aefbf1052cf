"""Allow or block URLs by host and path rules, using only built-in Spark expressions.

Each URL is expanded into the lookup keys that a rule could match: every host suffix combined with
every path prefix. Keys are prefiltered on the first four bytes of their SHA-256 digest, which keeps
the lookup table small even with millions of rules. The few remaining candidates are then verified
against the full digest.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.llm.frames import join_packed, materialize_for_join, unpack_row
from shopdex.operators.keyed import skew_aware_join

ACTIONS = ("allow", "block")

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (action, host, path) tuples."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    df: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, its best ``rule`` and a ``verdict``.

    A rule (``action``, ``host``, ``path``) matches its host and all subdomains when the URL path
    starts with the rule path. The longest rule takes precedence, then the longer host, then block
    over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host or a known
    action are ignored, and a null rule path matches every path. All rows are preserved, including
    duplicates. Input columns are preserved unless an added column has the same name.

    Values are never truncated, and empty input produces empty output.
    """
    if default not in ACTIONS:
        raise ValueError(f"the default must be one of {ACTIONS}, not {default!r}")
    rules = materialize_for_join(
        _normalize_rules(rules), extra_bytes=32 + F.octet_length("rule")
    )
    prefixes = materialize_for_join(
        rules.select(_digest_prefix().alias("prefix")).distinct()
    )

    host = url_host(F.col("url"))
    path = url_path(F.col("url"))
    distinct_urls = df.select(host.alias("host"), path.alias("path")).distinct()
    lookup_keys = _expand_lookup_keys(distinct_urls, rules).withColumn(
        "prefix", _digest_prefix()
    )
    candidates = skew_aware_join(lookup_keys, prefixes, ["prefix"], "semi")
    matches = skew_aware_join(candidates, rules, ["digest"], "inner")
    precedence = F.struct(F.length("rule"), "labels", "action", "rule")
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    return unpack_row(
        join_packed(df, _url_digest(host, path), best_matches),
        host=url_host(F.col("row.url")),
        path=url_path(F.col("row.url")),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.action", F.lit(default)),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _url_digest(host: Column, path: Column) -> Column:
    """Hash the host and path, delimited by ``?`` because neither part of a URL can contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _digest_prefix() -> Column:
    return F.conv(F.hex(F.substring("digest", 1, _PREFIX_BYTES)), 16, 10).cast("long")


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.where((host != "") & F.col("action").isin(*ACTIONS))
    return valid_rules.groupBy(
        _url_digest(host, path).alias("digest"),
        F.concat(host, path).alias("rule"),
        _label_count(host).alias("labels"),
        F.length(path).alias("path_length"),
    ).agg(F.max("action").alias("action"))


def _expand_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into the digests of its (host suffix, path prefix) combinations.

    Only label counts and path lengths that occur in the rules are generated. There are few of
    these: a thousand distinct values would require rules a thousand characters long.
    """
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in rules.agg(
            F.collect_set("labels"), F.collect_set("path_length")
        ).first()
    )
    host = F.col("host")
    path = F.col("path")
    dot = F.lit(".")
    host_suffixes = F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, dot, -n)
    )
    path_prefixes = F.transform(path_lengths, lambda n: F.left(path, n))
    return (
        urls.withColumn("address", _url_digest(host, path))
        .withColumn("suffix", F.explode(F.array_distinct(host_suffixes)))
        .withColumn("beginning", F.explode(F.array_distinct(path_prefixes)))
        .select(
            "address", _url_digest(F.col("suffix"), F.col("beginning")).alias("digest")
        )
    )
