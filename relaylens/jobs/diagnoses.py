"""Session diagnostics: malformed files, stale tokens, wrong targets and listener conflicts.

Clients validate none of this before connecting, so these problems only show in the recorded data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    nullif,
    sha2,
    struct,
    when,
)

from relaylens.functions import sectioned
from relaylens.functions.clock import timestamp_literal, micros_between
from relaylens.functions.columns import case_when
from relaylens.functions.urls import is_websocket_url
from relaylens.jobs import settings
from relaylens.jobs.credentials import token_rotation_history
from relaylens.jobs.sessions import resolve_credentials
from relaylens.jobs.usage import with_cluster_details
from relaylens.operators.defaults import OK
from relaylens.operators.joins import lookup_join
from relaylens.operators.windows import PrecedingMax, apply_windows
from relaylens.plans.lineage import materialize
from relaylens.sources.tables import read_table

_END_OF_TIME = "9999-12-31"
_MAX_PORT = 65_535


def credential_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of credentials files that a client's strict parser rejects or misreads.

    A fatal error fails every session of that home, even those that use no profile. The line
    contents are omitted because they may contain tokens.
    """
    files = read_table(spark, data_dir, "profile_files")
    syntax_errors = files.select(
        "file_id", "home_id", inline(sectioned.find_syntax_errors("text"))
    )
    return syntax_errors.withColumn(
        "fatal", col("fault").isin(*sectioned.FATAL_SYNTAX_ERRORS)
    )


def typed_token_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each token passed explicitly to a request or launch against its home's credentials.

    A token is 'current' if the latest file version at the time of use contained it, 'retired' if
    only earlier versions did, and 'unknown' if none had yet. Retired tokens are those left
    hardcoded after a rotation.
    """

    def read_token_uses(
        table: str, origin: str, id_col: str, time_col: str
    ) -> DataFrame:
        rows_with_token = read_table(spark, data_dir, table).filter(col("token") != "")
        return rows_with_token.select(
            lit(origin).alias("origin"),
            col(id_col).alias("start_id"),
            "home_id",
            sha2("token", 256).alias("token_sha256"),
            col(time_col).alias("at"),
        )

    grouped_history = token_rotation_history(spark, data_dir).groupBy(
        "home_id", "token_sha256", col("valid_from").alias("at")
    )
    valid_until = F.max(coalesce("valid_to", timestamp_literal(_END_OF_TIME)))
    validity_intervals = materialize(grouped_history.agg(valid_until.alias("until")))
    timeline = (
        read_token_uses("session_requests", "session", "request_id", "requested_at")
        .union(read_token_uses("relay_launches", "launch", "launch_id", "launched_at"))
        .unionByName(validity_intervals, allowMissingColumns=True)
    )
    # Validity intervals have a null origin, so they sort before token uses with the same timestamp.
    order_by = ["at", "origin", "start_id"]
    window_exprs = {"held_until": PrecedingMax("until")}
    with_validity = apply_windows(
        timeline, ["home_id", "token_sha256"], order_by, window_exprs
    )
    is_retired = col("held_until") <= col("at")
    return with_validity.filter(col("origin").isNotNull()).select(
        "origin",
        "start_id",
        "home_id",
        case_when([(is_retired, "retired"), (~is_retired, "current")], "unknown").alias(
            "standing"
        ),
        when(is_retired, col("held_until")).alias("retired_at"),
    )


def gateway_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accepted request's application, cluster and account against the inventory.

    ``verdict`` reports the first mismatch. The account of a retired cluster cannot be checked.
    """
    apps = read_table(spark, data_dir, "spark_apps")
    inventory = with_cluster_details(
        apps, read_table(spark, data_dir, "compute_clusters")
    ).select(
        "app_id",
        struct("cluster_id", "account_id", "started_at", "ended_at").alias("actual"),
    )
    requested_at = col("requested_at")
    mismatch_rules = [
        (col("actual").isNull(), "unknown_app"),
        (col("cluster_id") != col("actual.cluster_id"), "wrong_cluster"),
        (col("account_id") != col("actual.account_id"), "wrong_account"),
        (requested_at < col("actual.started_at"), "not_started"),
        (requested_at >= col("actual.ended_at"), "already_ended"),
    ]
    verdict = case_when(mismatch_rules, OK).alias("verdict")
    joined = lookup_join(
        _get_accepted_requests(spark, data_dir), inventory, ["app_id"], ["request_id"]
    )
    return joined.select("request_id", "app_id", "cluster_id", "account_id", verdict)


def listener_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions and manually launched relays whose port or socket was already in use.

    Their own relay cannot bind, so they may reach the earlier listener's application using that
    listener's token. Two listeners of a home conflict on a port if their addresses are equal or
    either binds to all interfaces. A listener holds its endpoint until it stops. With no recorded
    stop, a session that served a connection holds it indefinitely, which makes ``held_for_us``
    null; any other listener may never have started and is not counted as a holder. If there are
    several holders, the last to release the endpoint is reported.
    """
    address = col("listen_address")
    port = col("listen_port")
    endpoint = when(settings.is_socket_path(address), address).when(
        port.between(1, _MAX_PORT), port.cast("string")
    )
    listeners = materialize(
        _get_session_listeners(spark, data_dir)
        .unionByName(_get_launched_listeners(spark, data_dir), allowMissingColumns=True)
        .withColumn("endpoint", endpoint)
        .filter(col("endpoint").isNotNull())
    )

    def build_rule(
        scope: Column | str, can_block: Column | bool, can_be_blocked: Column | bool
    ) -> Column:
        fields = {"scope": scope, "holds": can_block, "seeks": can_be_blocked}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    # Each conflict rule gets its own window partition, which avoids a self-join of listeners.
    on_all_interfaces = settings.is_all_interfaces(address)
    conflict_rules = array(
        build_rule(
            concat(lit("both on "), address), can_block=True, can_be_blocked=True
        ),
        build_rule(
            "holder everywhere", can_block=on_all_interfaces, can_be_blocked=True
        ),
        build_rule(
            "newcomer everywhere", can_block=True, can_be_blocked=on_all_interfaces
        ),
    )
    holder_candidate = when(
        col("holds"), struct("until", "origin", "start_id", "app_id")
    )
    with_holder = apply_windows(
        listeners.select("*", inline(conflict_rules)),
        ["home_id", "endpoint", "scope"],
        ["at", "origin", "start_id"],
        {"holder": PrecedingMax(holder_candidate)},
    )
    released_at = nullif(col("holder.until"), timestamp_literal(_END_OF_TIME))
    return (
        with_holder.filter(col("seeks") & (col("holder.until") > col("at")))
        .groupBy("origin", "start_id", "home_id", "endpoint", "at", "app_id")
        .agg(F.max("holder").alias("holder"))
        .select(
            "origin",
            "start_id",
            "home_id",
            "endpoint",
            col("holder.origin").alias("holder_origin"),
            col("holder.start_id").alias("holder_id"),
            micros_between("at", released_at).alias("held_for_us"),
            (col("app_id") == col("holder.app_id")).alias("same_app"),
        )
    )


def _get_session_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    served_requests = (
        read_table(spark, data_dir, "relay_connections")
        .filter(settings.was_served())
        .select("request_id", timestamp_literal(_END_OF_TIME).alias("unless_stopped"))
        .distinct()
    )
    sessions = settings.with_listener_columns(_get_accepted_requests(spark, data_dir))
    return sessions.join(served_requests, "request_id", "left").select(
        lit("session").alias("origin"),
        col("request_id").alias("start_id"),
        "home_id",
        "app_id",
        "listen_address",
        "listen_port",
        col("requested_at").alias("at"),
        coalesce("stopped_at", "unless_stopped").alias("until"),
    )


def _get_launched_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listeners of relay launches whose gateway URL the CLI accepts."""
    port = coalesce("port", lit(str(settings.DEFAULT_PORT)))
    launches = read_table(spark, data_dir, "relay_launches").filter(
        is_websocket_url("url")
    )
    return launches.join(
        read_table(spark, data_dir, "launch_stops"), "launch_id", "left"
    ).select(
        lit("launch").alias("origin"),
        col("launch_id").alias("start_id"),
        "home_id",
        coalesce("listen_address", lit(settings.ALL_INTERFACES)).alias(
            "listen_address"
        ),
        when(port.rlike(r"\A[0-9]+\z"), port.try_cast("long")).alias("listen_port"),
        col("launched_at").alias("at"),
        col("stopped_at").alias("until"),
    )


def _get_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "session_requests")
    resolved = resolve_credentials(
        requests, read_table(spark, data_dir, "profile_files")
    )
    return resolved.filter(col("status") == OK)
