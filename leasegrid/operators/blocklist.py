"""Drop sub-requests whose resource type or url matches the blocklist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasegrid.sources.blocklist import read_blocklist

#: Characters in a row that patterns without a word of their own are found by.
GRAM = 3
DEFAULT_LISTS = ["resource_types", "url_patterns"]


def pattern_regex(pattern: Column) -> Column:
    """Whole-url regex of a wildcard pattern: '*' is any text, the rest literal, case is ignored."""
    literal = F.regexp_replace(pattern, r"([\\.\[\]{}()+?^$|])", r"\\$1")
    return F.concat(F.lit("(?is)^"), F.replace(literal, F.lit("*"), F.lit(".*")), F.lit("$"))


def pattern_token(pattern: Column) -> Column:
    """The longest run of letters and digits that every matching url holds as a whole.

    Runs next to a '*' may continue in the url, so they don't count. Null if
    the pattern has none.
    """
    runs = F.regexp_extract_all(F.lower(pattern), F.lit(r"(?<![a-z0-9*])([a-z0-9]+)(?![a-z0-9*])"), F.lit(1))
    return F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("run")))).run


def pattern_gram(pattern: Column) -> Column:
    """The last ``GRAM`` characters of the longest literal part, null if it is shorter.

    Every matching url holds them somewhere.
    """
    parts = F.transform(F.split(F.lower(pattern), r"\*"), lambda p: F.struct(F.length(p).alias("n"), p.alias("part")))
    longest = F.array_max(parts)
    return F.when(longest.n >= GRAM, F.right(longest.part, F.lit(GRAM)))


def blocked_urls(urls: DataFrame, patterns: DataFrame) -> DataFrame:
    """The ``url`` values that match a ``pattern``.

    A pattern meets only urls that hold its token, or else its run of characters.
    Only patterns with literal parts of less than ``GRAM`` characters are held
    against every url.
    """
    urls = urls.select("url").distinct()
    token, gram = pattern_token(F.col("pattern")), pattern_gram(F.col("pattern"))
    rules = patterns.select(token.alias("token"), F.when(token.isNull(), gram).alias("gram"), pattern_regex(F.col("pattern")).alias("rx"))
    matches = F.rlike("url", F.col("rx"))
    text = F.lower("url")
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit("([a-z0-9]+)"), F.lit(1)))
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))),
                                         lambda i: F.substring(text, i, F.lit(GRAM))))
    found = [urls.select("url", F.explode(keys).alias(name)).join(rules.where(F.col(name).isNotNull()), name).filter(matches).select("url")
             for name, keys in (("token", tokens), ("gram", grams))]
    anywhere = urls.join(rules.where("token IS NULL AND gram IS NULL"), matches, "left_semi")
    return found[0].unionByName(found[1]).unionByName(anywhere).distinct()


def block_resources(requests: DataFrame, rules: DataFrame,
                    lists: list[str] | None = None) -> DataFrame:
    """Requests kept after the blocklist: type match (case-insensitive) first,
    else whole-url wildcard match (case-insensitive)."""
    entries = read_blocklist(rules).filter(F.col("list_name").isin(lists or DEFAULT_LISTS))
    types = entries.filter("kind = 'type'").select(F.lower("value").alias("_type")).distinct()
    kept = requests.join(types, F.lower(requests.resource_type) == F.col("_type"), "left_anti")
    patterns = entries.filter("kind = 'pattern'").select(F.col("value").alias("pattern")).distinct()
    return kept.join(blocked_urls(kept, patterns), "url", "left_anti").select(*requests.columns)
