"""Column expressions for building gateway URLs and parsing user-entered ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
    substr,
    url_decode,
    when,
)

from relaylens.functions.columns import ColumnOrName, as_column

# Placeholders, in order: scheme, host, cluster ID, application ID and account ID.
_GATEWAY_URL_TEMPLATE = "%s://%s/cluster/%s/app/%s/connect?accountId=%s"

# SCHEME://HOST[:PORT][/PATH][?QUERY][#FRAGMENT]
_URL_PATTERN = r"\A([A-Za-z]+)://([A-Za-z0-9.-]+)(?::([0-9]{1,5}))?(/[^?#]*)?(?:\?([^#]*))?(?:#(.*))?\z"
_SCHEME, _HOST, _PORT, _PATH, _QUERY, _FRAGMENT = range(1, 7)
_INVALID_URL_CHAR_PATTERN = r"[^!-~]|%(?![0-9A-Fa-f]{2})"


def gateway_url(
    scheme: ColumnOrName,
    host: ColumnOrName,
    cluster_id: ColumnOrName,
    app_id: ColumnOrName,
    account_id: ColumnOrName,
) -> Column:
    """Build the gateway URL for an application. Components are not URL-encoded."""
    return format_string(
        _GATEWAY_URL_TEMPLATE, scheme, host, cluster_id, app_id, account_id
    )


def is_websocket_url(url: ColumnOrName) -> Column:
    return as_column(url).rlike(r"(?i)\Awss?://")


def is_valid_url(url: ColumnOrName) -> Column:
    """Check that the whole string is a printable-ASCII URL with valid escapes; never null."""
    url = as_column(url)
    return (
        url.isNotNull()
        & ~url.rlike(_INVALID_URL_CHAR_PATTERN)
        & url.rlike(_URL_PATTERN)
    )


def parse_url_parts(valid_url: Column) -> dict[str, Column]:
    """Extract the lowercased scheme and host, plus port, path and fragment, without decoding."""
    return {
        "scheme": lower(regexp_extract(valid_url, _URL_PATTERN, _SCHEME)),
        "host": lower(regexp_extract(valid_url, _URL_PATTERN, _HOST)),
        "port": nullif(regexp_extract(valid_url, _URL_PATTERN, _PORT), lit("")).cast(
            "long"
        ),
        "path": regexp_extract(valid_url, _URL_PATTERN, _PATH),
        "fragment": when(
            valid_url.contains("#"), regexp_extract(valid_url, _URL_PATTERN, _FRAGMENT)
        ),
    }


def get_query_parameter(valid_url: Column, name: str) -> Column:
    """Return the decoded value of the first query parameter called ``name``, or null if absent."""
    prefix = f"{name}="
    params = split(regexp_extract(valid_url, _URL_PATTERN, _QUERY), "&")
    first_match = get(F.filter(params, lambda param: param.startswith(prefix)), 0)
    return url_decode(substr(first_match, lit(len(prefix) + 1)))
