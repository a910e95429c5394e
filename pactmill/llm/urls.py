"""URL parsing helpers. Unlike ``parse_url``, these tolerate malformed URLs in crawl data."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
