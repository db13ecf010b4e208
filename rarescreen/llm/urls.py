"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarescreen.llm.corpus import text_or_empty

_URL_PATTERN = r"(?s)^(.*?://)([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip them: their capture group is empty.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_CANONICAL_PATTERN = (
    r"""(?is)^<link.*\srel\s*=\s*(?:["'][^"']*\s|["'])?canonical[\s"'/>]"""
)
_REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh[\s"'/>]"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s>]*)"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and any of ``/?#``, else empty."""
    return _ascii_lower(_part(url, 2))


def extract_path(url: Column) -> Column:
    """Return the path between the host and ``?`` or ``#``; empty if there is no ``://``."""
    return _part(url, 3)


def normalize_url(url: Column) -> Column:
    """Drop the fragment and lowercase the scheme and host; return null if there is no ``://``."""
    normalized = F.concat(
        _ascii_lower(_part(url, 1)), extract_host(url), extract_path(url), _part(url, 4)
    )
    return F.when(url.contains("://"), normalized)


def parent_domains(host: Column) -> Column:
    """Return the host and all its parent domains, e.g. ``c``, ``b.c`` and ``a.b.c``."""
    return F.transform(F.split(host, r"\."), lambda _, i: _last_labels(host, i + 1))


def extract_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = F.when(
            tag.rlike(_CANONICAL_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        ).when(
            tag.rlike(_REFRESH_PATTERN), F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(text_or_empty(html), F.lit(_TAG_PATTERN), 1)
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve a possibly relative ``link`` against the ``base`` URL."""
    origin = F.concat(_part(base, 1), _part(base, 2))
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    query_and_fragment = F.regexp_extract(link, r"(?s)[?#].*", 0)
    base_dir = F.concat(
        F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), F.lit("/")
    )
    full_path = F.when(path.startswith("/"), path).otherwise(F.concat(base_dir, path))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(_part(base, 1), F.substr(link, F.lit(3))))
        .when(link.startswith("?"), F.concat(origin, extract_path(base), link))
        .when(path == "", base)
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _last_labels(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
