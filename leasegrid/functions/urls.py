"""Url parts and resolution of links against a page url, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_AUTH = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def scheme(u: Column) -> Column:
    return F.regexp_extract(u, _SCHEME, 1)


def authority(u: Column) -> Column:
    return F.regexp_extract(u, _AUTH, 1)


def host(u: Column) -> Column:
    """Lower-cased host of an absolute url (no user info, no port); null if none."""
    h = F.lower(F.regexp_extract(authority(u), r"^(?:[^@]*@)?(\[[^\]]*\]|[^:]*)", 1))
    return F.when(h != "", h)


def path(u: Column) -> Column:
    return F.regexp_extract(u, _PATH, 1)


def _without_dots(u: Column) -> Column:
    """An absolute url without the segments ``.`` and ``..`` in its path."""
    p = path(u)
    steps = F.aggregate(
        F.split(F.substr(p, F.lit(2)), "/"), F.array().cast("array<string>"),
        lambda kept, step: F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
        .when(step == ".", kept).otherwise(F.concat(kept, F.array(step))))
    folder = F.when(p.rlike(r"/\.\.?$") & (F.size(steps) > 0), "/").otherwise("")
    head = F.concat(scheme(u), F.lit("://"), authority(u))
    tail = F.substr(u, F.length(head) + F.length(p) + 1)
    return F.when(p.rlike(r"/\.\.?(/|$)"), F.concat(head, F.lit("/"), F.array_join(steps, "/"), folder, tail)).otherwise(u)


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve ``ref`` against the absolute url ``base`` (as a browser does).

    Absolute refs are kept; '//host' takes the base scheme; '/path' the base
    origin; '?q' and '#f' replace the base query or fragment; anything else
    is taken relative to the base path up to its last '/', and '.' and '..'
    steps are followed.
    """
    origin = F.concat(scheme(base), F.lit("://"), authority(base))
    p = path(base)
    directory = F.when(p == "", F.lit("/")).otherwise(F.regexp_extract(p, r"^(.*/)", 1))
    no_frag = F.regexp_replace(base, "#.*$", "")
    no_query = F.regexp_replace(no_frag, r"\?.*$", "")
    return (
        F.when(ref.isNull(), F.lit(None).cast("string"))
        .when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), ref)
        .when(ref.startswith("//"), F.concat(scheme(base), F.lit(":"), ref))
        .when(ref.startswith("/"), _without_dots(F.concat(origin, ref)))
        .when(ref == "", no_frag)
        .when(ref.startswith("?"), F.concat(no_query, ref))
        .when(ref.startswith("#"), F.concat(no_frag, ref))
        .otherwise(_without_dots(F.concat(origin, directory, ref)))
    )


def collapse_path_slashes(u: Column) -> Column:
    """Replace runs of '/' by one '/' in the path of an absolute url only."""
    head = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    p = path(u)
    tail = F.substr(u, F.length(head) + F.length(p) + 1)
    return F.when(head != "", F.concat(head, F.regexp_replace(p, "/{2,}", "/"), tail)).otherwise(u)


def query_param(u: Column, key: str) -> Column:
    """First value of query parameter ``key`` (url-decoded); null when absent or blank."""
    raw = F.regexp_extract(u, rf"[?&]{key}=([^&#]*)", 1)
    has = u.rlike(rf"[?&]{key}=")
    decoded = F.try_url_decode(F.regexp_replace(raw, r"\+", " "))
    return F.when(has & (raw != ""), decoded)
