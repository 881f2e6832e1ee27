"""Apply URL allow and block rules using a sort-merge range join.

Reversing the labels of `blog.example.net` gives `net.example.blog.`, so a domain and its subdomains
share a key prefix and form an interval in sort order. The same holds for a path and its subpaths.
These intervals are nested or disjoint, so a sweep over the sorted keys can track the matching rules
with a stack of open intervals. One sweep finds the rule hosts that match each URL, and a second
finds the longest matching path for each. Rules are never broadcast, so the rule table can be as
large as the URL table.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.splitters import constant_array, count_at_most
from flagfall.session import shuffle_partitions
from flagfall.sources.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
SAMPLED_KEYS_PER_RANGE = 64

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sentinel bytes that never occur in UTF-8 and sort after every valid UTF-8 byte.
_BEFORE_PATH = b"\xfd"
_BEFORE_SALT = b"\xfe"
_AFTER_ALL = b"\xff"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`.

    Returns an empty string if there is no `://`.
    """
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to a `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule` and `verdict` for every row of `pages`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path, and the longest matching rule applies. Ties go to
    the longer host, then to `block`. A rule without a path matches every path; one without a host
    or verdict is ignored. Unmatched URLs, including null or malformed ones, get a null `rule` and
    the `default` verdict. Duplicate rows are preserved.
    """
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    url, path = F.col("page.url"), F.col("path")
    host_key = _host_key(F.col("host"))
    rule_name = F.concat("host", path)

    host_probes = pages.select(F.struct("page_id", "url").alias("page")).select(
        _host_key(url_host(url)).alias("key"), F.struct("page").alias("probe")
    )
    host_prefixes = rules.select(
        host_key.alias("key"), host_key.alias("value")
    ).distinct()
    host_matches = materialize_as_parquet(
        _match_prefixes(materialize_as_parquet(host_probes, "urls"), host_prefixes),
        "ruled-hosts",
    )
    host_matches = host_matches.select("probe.page", "level", "value")

    path_probes = host_matches.filter(F.col("level") > 0).select(
        _path_key(F.col("value"), url_path(url)).alias("key"),
        F.struct("page", (F.col("level") == 1).alias("is_outermost")).alias("probe"),
    )
    priority = F.struct(
        F.length(rule_name), F.length("host"), "verdict", rule_name.alias("rule")
    )
    path_prefixes = rules.groupBy(_path_key(host_key, path).alias("key")).agg(
        F.max(priority).alias("value")
    )
    is_first_for_row = F.col("probe.is_outermost") & (F.col("level") <= 1)
    matched_pages = (
        _match_prefixes(path_probes, path_prefixes)
        .groupBy("probe.page")
        .agg(F.max("value").alias("best"), F.count_if(is_first_for_row).alias("copies"))
        .select("page", "best", F.explode(F.sequence(F.lit(1), "copies")))
    )
    unmatched_pages = host_matches.filter(F.col("level") == 0).select("page")
    return matched_pages.unionByName(unmatched_pages, allowMissingColumns=True).select(
        "page.*",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(_BEFORE_PATH), path.cast("binary"))


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each `probe` to the `value` of every prefix of its `key`, with the shortest at `level` 1.

    An unmatched probe is returned once, at level 0. The running sum of interval start and end
    events gives the stack height, and the active interval at each level is the last one started
    there. Keys are range-partitioned, and start events are replicated to every range their interval
    overlaps. Probe keys are salted so that a hot host or URL can be split across partitions.
    """
    salt = F.hex(F.xxhash64("probe")).cast("binary")
    probes = probes.withColumn("key", F.concat("key", F.lit(_BEFORE_SALT), salt))
    bounds = _range_bounds(probes.select("key").union(prefixes.select("key")))

    def get_range_id(key: Column) -> Column:
        return count_at_most(F.hex(key), constant_array(bounds, "string"), len(bounds))

    start = F.col("key")
    end = F.concat("key", F.lit(_AFTER_ALL))
    overlapping_ranges = F.explode(F.sequence(get_range_id(start), get_range_id(end)))
    start_events = prefixes.withColumn("range", overlapping_ranges).withColumn(
        "step", F.lit(1)
    )
    end_events = prefixes.select(end, get_range_id(end), F.lit(-1)).toDF(
        "key", "range", "step"
    )
    events = (
        probes.withColumns({"range": get_range_id(start), "step": F.lit(0)})
        .unionByName(start_events, allowMissingColumns=True)
        .unionByName(end_events, allowMissingColumns=True)
    )

    def cumulative_window(*partition_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    step, height = F.col("step"), F.col("height")
    min_level = F.when(step == 0, F.least(height, F.lit(1))).otherwise(height)
    return (
        events.repartitionById(len(bounds) + 1, "range")
        .withColumn("height", F.sum(step).over(cumulative_window("range")))
        .filter(step >= 0)
        .withColumn("level", F.explode(F.sequence(min_level, height)))
        .withColumn(
            "value",
            F.last("value", ignorenulls=True).over(cumulative_window("range", "level")),
        )
        .filter(step == 0)
        .select("probe", "level", "value")
    )


def _range_bounds(keys: DataFrame) -> list[str]:
    """Sample hex-encoded bounds for evenly sized ranges. They affect load balance, not results."""
    sample_size = SAMPLED_KEYS_PER_RANGE * shuffle_partitions(keys.sparkSession)
    sampled_keys = (
        keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
        .select(F.hex("key"))
        .collect()
    )
    return sorted(
        {
            key
            for (key,) in sorted(sampled_keys)[
                SAMPLED_KEYS_PER_RANGE::SAMPLED_KEYS_PER_RANGE
            ]
        }
    )
