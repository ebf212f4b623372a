"""Allow and block rules for URLs, matched by a sort-merge range join.

Reversing a host's labels makes each domain's key a prefix of its subdomains' keys, so a rule is an interval of
sorted keys, and intervals are either nested or disjoint. One sweep over the sorted hosts finds the rule hosts that
match each URL, and a second over the paths under those hosts finds the most specific rule. Neither the rules nor the
URLs need to fit in memory, and a skewed host, even one with a third of all URLs, is split like any other range.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
)

from waymark.llm.corpus import lower_ascii, text_or_empty
from waymark.operators.running import max_before, sum_before, running_by_range
from waymark.operators.selection import first_per_key
from waymark.operators.skew import lookup_join, quoted

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every string that starts with the prefix.
_UPPER_BOUND_BYTE = b"\xff"
_OPEN, _POINT, _CLOSE = -1, 0, 1


def build_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a short list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. Duplicate rows are preserved.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule wins, with ties going to the longer host, then to ``block``.
    If none matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty, and rules
    without a host or verdict are ignored.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": lower_ascii(host), "path": path}
    )
    rules = (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            lower_ascii(col("host")).alias("host"), text_or_empty("path").alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumns({"site": _reversed_host(), "rule": concat("host", "path")})
    )

    distinct_urls = (
        parsed.select("host", "path").distinct().withColumn("key", _reversed_host())
    )
    sites = rules.select(
        col("site").alias("prefix"), col("site").alias("value")
    ).distinct()
    site_matches = _with_matching_prefixes(distinct_urls, sites).select(
        "host", "path", explode("stack").alias("site")
    )

    # A host cannot contain a slash, so it is an unambiguous separator between site and path.
    site_path = concat("site", lit("/"), "path")
    rule_matches = _with_matching_prefixes(
        site_matches.withColumn("key", site_path),
        rules.select(
            site_path.alias("prefix"), struct("rule", "verdict").alias("value")
        ),
    )
    best_per_site = rule_matches.select(
        "host", "path", "site", inline(F.slice("stack", -1, 1))
    )
    best_per_url = first_per_key(
        best_per_site,
        ["host", "path"],
        [length(name).desc() for name in ("rule", "site")],
    )
    joined = lookup_join(parsed, best_per_url.drop("site"), ["host", "path"])
    return joined.select(
        *map(quoted, parsed.columns),
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _reversed_host() -> Column:
    """Reverse the labels of ``host``, so that ``www.example.com`` becomes ``com.example.www.``."""
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _with_matching_prefixes(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Replace each point's ``key`` with a ``stack`` of the ``value`` of every matching ``prefix``, shortest first.

    A first sweep over just the interval endpoints computes each interval's nesting level. A point's stack then holds
    the most recently opened interval at each level, up to the number of intervals open at that point.
    """
    prefix = col("prefix").cast("binary")
    open_events = intervals.select(
        prefix.alias("key"), lit(_OPEN).alias("event"), "value"
    )
    close_events = intervals.select(
        concat(prefix, lit(_UPPER_BOUND_BYTE)), lit(_CLOSE), "value"
    )
    order_by = ["key", "event"]
    depth = sum_before(-col("event"))
    endpoints = running_by_range(
        open_events.union(close_events), [], order_by, level=depth
    )
    num_levels = endpoints.agg(F.max("level")).first()[0] or 1

    point_events = points.withColumns(
        {"key": col("key").cast("binary"), "event": lit(_POINT)}
    )
    opened = when(col("event") == _OPEN, struct("key", "value"))
    last_opened = {
        f"top_{level}": max_before(when(col("level") == level, opened))
        for level in range(num_levels)
    }
    events = running_by_range(
        point_events.unionByName(endpoints, allowMissingColumns=True),
        [],
        order_by,
        depth=depth,
        **last_opened,
    )
    stack = F.slice(
        array(*(f"{name}.value" for name in last_opened)), 1, col("depth").cast("int")
    )
    return events.filter(col("event") == _POINT).select(
        *points.drop("key").columns, stack.alias("stack")
    )
