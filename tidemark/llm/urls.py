"""Column expressions for parsing and normalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w+|fbclid|gclid|msclkid)="


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, user info, default port, tracking parameters and fragment. Return null if there is no host."""
    host = F.regexp_replace(extract_host(url), r"\A.*@|\.?(?::80|:443)?\z", "")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.when(
        host != "", F.concat(host, path, F.lit("?"), F.array_join(query_params, "&"))
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)
