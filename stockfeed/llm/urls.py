"""Column expressions for parsing URLs and extracting the alias URLs that a page declares."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"

# Comments and scripts are matched only to skip any tags inside them.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"(?i)(^|\s)canonical(\s|$)"
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def parse_address(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` (ASCII lower-cased), ``path`` and ``query``.

    The host follows the first ``://``; if that is missing or the URL is null, all fields are empty.
    Scheme and fragment are dropped, since URLs that differ only in those lead to the same page.
    """
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL, n) for n in (1, 2, 3)
    )
    return _build_address(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query
    )


def normalize_address(address: Column) -> Column:
    """Replace an empty path with ``/`` and resolve ``.`` and ``..`` segments."""
    path = address["path"]
    resolved_path = when(path.contains("/."), _remove_dot_segments(path)).otherwise(
        path
    )
    return _build_address(
        address["host"],
        when(path == "", "/").otherwise(resolved_path),
        address["query"],
    )


def get_host_suffixes(host: Column) -> Column:
    """Return the host and its parent domains: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    return regexp_extract_all(host, lit(r"(?s)(?:^|(?<=\.))(?=(.*))"), 1)


def extract_alias_hrefs(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            _CANONICAL
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        raw_href = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1),
        )
        return btrim(replace(raw_href, lit("&amp;"), lit("&")), lit(string.whitespace))

    tags = array_remove(regexp_extract_all(coalesce(html, lit("")), lit(_TAGS), 1), "")
    return array_distinct(array_compact(transform(tags, extract_target)))


def resolve_href(href: Column, base: Column) -> Column:
    """Resolve ``href`` against the ``base`` address."""
    path = regexp_extract(href, r"^[^?#]*", 0)
    query = regexp_extract(href, r"^[^?#]*([^#]*)", 1)
    base_dir = coalesce(regexp_substr(base["path"], lit(r"(?s)^.*/")), lit("/"))
    absolute_path = when(path.startswith("/"), path).otherwise(concat(base_dir, path))
    same_page_query = when(query == "", base["query"]).otherwise(query)
    return (
        when(href.rlike(_SCHEME), parse_address(href))
        .when(href.startswith("//"), parse_address(concat(lit(":"), href)))
        .when(path == "", _build_address(base["host"], base["path"], same_page_query))
        .otherwise(
            _build_address(base["host"], _remove_dot_segments(absolute_path), query)
        )
    )


def _build_address(host: Column, path: Column, query: Column) -> Column:
    return struct(host.alias("host"), path.alias("path"), query.alias("query"))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
