"""Follow links between fetched pages over any number of levels.

Each level is one join of the urls reached last with the links on their pages, and
only urls that are new go on. So the walk ends in cycles too, and no page is walked
twice from one start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.functions import html as H
from leasegrid.functions.urls import resolve_url
from leasegrid.session import checkpointed


def page_links(pages: DataFrame) -> DataFrame:
    """The distinct links (``url``, ``link``) on pages, resolved against the page's url."""
    anchors = H.select(F.col("nodes"), H.all_of(H.tag_is("a"), H.has_attr("href")))
    return H.with_nodes(pages).select("url", F.explode(anchors).alias("a")).select(
        "url", resolve_url(F.col("url"), H.attr(F.col("a"), "href")).alias("link")).distinct()


def follow_links(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Every url reached from each of the start urls, and the fewest links to it.

    ``pages`` has ``url`` and ``body``, ``starts`` has ``url``. Urls are compared
    exactly. Returns ``start_url``, ``url``, ``depth`` (0 for the start itself) and
    ``fetched``: false for a url that no page has, so that its own links are unknown.
    """
    links = page_links(pages).transform(checkpointed)
    last = starts.where("url IS NOT NULL").select(F.col("url").alias("start_url"), "url", F.lit(0).alias("depth")).distinct()
    levels = []
    while not last.isEmpty():
        levels.append(last)
        reached = reduce(DataFrame.unionByName, levels).select("start_url", "url")
        ahead = last.join(links, "url").select("start_url", F.col("link").alias("url")).where("url IS NOT NULL").distinct()
        last = ahead.join(reached, ["start_url", "url"], "left_anti").withColumn("depth", F.lit(len(levels))).transform(checkpointed)
    known = pages.select("url").distinct().withColumn("fetched", F.lit(True))
    return reduce(DataFrame.unionByName, levels, last).join(known, "url", "left").select(
        "start_url", "url", "depth", F.coalesce("fetched", F.lit(False)).alias("fetched"))
