"""Column expressions over crawl records: URL parts, media type, HTML head,
stylesheet links, digests and URI checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stylesheet link pattern searched in the page head ('.' stops at line ends,
# '*' is greedy, so a match runs to the last '/>' of its line).
STYLESHEET_PATTERN = "<link rel=('stylesheet'|\"stylesheet\").*/>"

# File names that mark a page as using the Bootstrap framework.
BOOTSTRAP_MARKERS = ("bootstrap.min.css", "bootstrap.css")

# The tag that ends the head region searched for stylesheet links.
BODY_TAG = "<body"

# Characters a target URI may hold (RFC 3986 unreserved, reserved and '%').
URI_BAD_CHAR = r"[^A-Za-z0-9._~:/?#\[\]@!$&'()*+,;=%-]"

# Limit on HTTP header size in bytes.
HTTP_HEADER_MAX_BYTES = 32_768

# Base32 alphabet of RFC 4648, and Spark's conv() digits for base 32.
_RFC4648_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of(url: Column | str) -> Column:
    """Text between the 2nd and 3rd '/' of the URL, or to its end; kept as written.

    NULL when the URL is NULL or has fewer than two '/'.
    """
    return F.get(F.split(_c(url), "/", 4), 2)


def normalized_host_of(url: Column | str) -> Column:
    """The host reduced to its name: user info, a port, a query or fragment
    without a slash before it, and trailing dots removed; lower-cased.

    'http://U@A.NL.:8080?q=1' gives 'a.nl'. NULL where :func:`host_of` is NULL.
    """
    h = host_of(url)
    h = F.regexp_replace(h, "(?s)[?#].*$", "")
    h = F.regexp_replace(h, "(?s)^.*@", "")
    h = F.regexp_replace(h, ":[0-9]*$", "")
    return F.lower(F.rtrim(h, F.lit(".")))


def tld_of(host: Column | str) -> Column:
    """Last '.'-separated label of the host once trailing dots are stripped."""
    return F.substring_index(F.rtrim(_c(host), F.lit(".")), ".", -1)


def mime_of(content_type: Column | str) -> Column:
    """Content type before its first ';', lower-cased, not trimmed."""
    return F.lower(F.substring_index(_c(content_type), ";", 1))


def is_html(content_type: Column | str) -> Column:
    """True when the content type holds 'text/html' (case-sensitive); NULL counts as false."""
    return F.coalesce(_c(content_type).contains("text/html"), F.lit(False))


def html_of(payload: Column | str) -> Column:
    """Payload bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(payload).cast("string"))


def head_of(html: Column | str) -> Column:
    """Text before the first '<body' (case-sensitive), or all of it."""
    return F.substring_index(_c(html), BODY_TAG, 1)


def payload_head(payload: Column | str) -> Column:
    """The decoded head of an HTML payload: :func:`head_of` (:func:`html_of`),
    computed by cutting the raw bytes first.

    '<body' is ASCII, and in UTF-8 an ASCII byte never occurs inside a
    multi-byte sequence nor is swallowed by a replaced invalid one, so the
    first '<body' of the bytes is the first '<body' of the decoded text.
    Cutting first means the page body is never decoded.
    """
    return F.make_valid_utf8(F.substring_index(_c(payload).cast("string"), BODY_TAG, 1))


def stylesheets_of(head: Column | str, pattern: str = STYLESHEET_PATTERN) -> Column:
    """All non-overlapping matches of the stylesheet pattern, left to right."""
    return F.regexp_extract_all(_c(head), F.lit(pattern), 0)


def links_marker(stylesheets: Column | str, markers: Sequence[str] = BOOTSTRAP_MARKERS) -> Column:
    """True when some stylesheet match contains one of the markers."""
    def has_marker(s: Column) -> Column:
        cond = F.lit(False)
        for m in markers:
            cond = cond | s.contains(m)
        return cond

    return F.exists(_c(stylesheets), has_marker)


def uses_framework(payload: Column | str, markers: Sequence[str] = BOOTSTRAP_MARKERS,
                   pattern: str = STYLESHEET_PATTERN) -> Column:
    """True when the page head links a stylesheet whose match holds a marker."""
    return links_marker(stylesheets_of(payload_head(payload), pattern), markers)


def sha1_base32(data: Column | str) -> Column:
    """'sha1:' + RFC 4648 base32 (upper case) of the SHA-1 of binary ``data``.

    The 40 hex digits of ``sha1`` split into four 40-bit groups; each group
    converts to eight base-32 digits, which are then mapped onto the RFC 4648
    alphabet. 160 bits fill 32 characters exactly, so no padding occurs.
    """
    hexd = F.sha1(_c(data))
    groups = [F.lpad(F.conv(F.substring(hexd, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*groups), _CONV_BASE32, _RFC4648_BASE32))


def block_bytes(http_header: Column | str, payload: Column | str) -> Column:
    """The record block: HTTP header as UTF-8 bytes (none when NULL), then the payload."""
    return F.concat(F.coalesce(_c(http_header).cast("binary"), F.lit(b"").cast("binary")), _c(payload))


def has_bad_uri(url: Column | str) -> Column:
    """True when the URL holds a character outside the URI character set; NULL URL gives false."""
    return F.coalesce(_c(url).rlike(URI_BAD_CHAR), F.lit(False))


def big_http_header(http_header: Column | str) -> Column:
    """True when the HTTP header is longer than the limit in UTF-8 bytes."""
    return F.coalesce(F.octet_length(_c(http_header)) > HTTP_HEADER_MAX_BYTES, F.lit(False))
