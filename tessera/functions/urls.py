"""URL host extraction that keeps the URL's own spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL: the text after the first ``://`` up to the first ``/``,
    ``?``, ``#`` or the end, without any user part (up to the last ``@``) and
    without a trailing ``:digits`` port. Case and non-ASCII letters are kept.
    NULL when the URL has no ``://``.

    Built from string functions rather than ``parse_url``, which rejects
    spaces and underscores that real logs contain.
    """
    start = F.instr(url, "://")
    rest = F.substring(url, start + 3, 1 << 30)
    authority = F.regexp_extract(rest, r"^[^/?#]*", 0)
    no_user = F.substring_index(authority, "@", -1)
    host = F.regexp_replace(no_user, r":[0-9]+\z", "")
    return F.when(start > 0, host)


def url_path(url: Column) -> Column:
    """Path of a URL as written: what follows the host and port up to the first
    ``?``, ``#`` or the end. Empty when the URL has no ``://``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
