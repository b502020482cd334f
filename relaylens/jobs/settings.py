"""Defaults and column expressions for session connection settings, shared by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from relaylens.functions.numbers import finite_or_null

NO_PORT = -1
DEFAULT_PORT = 15002
ALL_INTERFACES = "0.0.0.0"

# Default values for session settings that the caller omits.
DEFAULTS = {
    "scheme": "wss",
    "host": "gateway.example",
    "port": NO_PORT,
    "bind_address": ALL_INTERFACES,
    "ping_interval": -1.0,
    "use_java": False,
}


def get_setting(name: str) -> Column:
    """Return a request's setting, falling back to its default when null."""
    return coalesce(name, lit(DEFAULTS[name]))


def is_socket_path(address: Column) -> Column:
    return address.startswith("/")


def is_all_interfaces(address: Column) -> Column:
    return address.isin(ALL_INTERFACES, "")


def expects_pings() -> Column:
    """Return whether a request has a finite, positive ping interval; false for the Java bridge."""
    return coalesce(finite_or_null("ping_interval") > 0, lit(False)) & ~get_setting(
        "use_java"
    )


def was_served() -> Column:
    """Return whether the gateway accepted a connection, including one that is still open."""
    return ~col("outcome").eqNullSafe("refused")


def with_listener_columns(requests: DataFrame) -> DataFrame:
    """Apply the defaults, and add ``listen_address``, ``listen_port`` and ``transport``.

    A relay with neither a port nor a socket path generates its own Unix socket, represented by a
    null address. The Java bridge uses the default port instead.
    """
    use_java = col("use_java")
    address = col("bind_address")
    is_port_unset = col("port") == NO_PORT
    uses_generated_socket = ~use_java & is_port_unset & ~is_socket_path(address)
    listener_cols = {
        "listen_address": when(~uses_generated_socket, address),
        "listen_port": when(use_java & is_port_unset, DEFAULT_PORT)
        .otherwise(col("port"))
        .cast("long"),
        "transport": when(
            uses_generated_socket | is_socket_path(address), "unix"
        ).otherwise("tcp"),
    }
    return requests.withColumns(
        {name: get_setting(name) for name in DEFAULTS}
    ).withColumns(listener_cols)
