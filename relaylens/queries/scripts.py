"""Run multi-command SQL scripts, in which each command can use the results of earlier ones."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from relaylens.plans.lineage import release
from relaylens.queries.sql_text import materialize_and_show
from relaylens.session import side_session
from relaylens.sources.folders import resolve_output_dir
from relaylens.sources.views import load_referenced_tables

# NOT IN broadcasts its subquery regardless of size, so it is only used here on a small range of
# days (one year by default).
LAPSED_CUSTOMERS_SQL = """
    CREATE TEMPORARY VIEW balances AS
    SELECT c_custkey, c_nationkey, CAST(c_acctbal AS DECIMAL(27, 2)) AS balance
    FROM customer
    WHERE abs(c_acctbal) < double('inf');

    CREATE TEMPORARY VIEW well_funded AS
    SELECT c_custkey
    FROM (
        SELECT *, (SELECT struct(sum(balance) AS total, count(*) AS size) FROM balances AS peers
                   WHERE peers.c_nationkey = own.c_nationkey AND peers.balance > 0) AS nation
        FROM balances AS own
    )
    WHERE balance * nation.size > nation.total;

    DECLARE VARIABLE last_day DATE;
    SET VARIABLE last_day = (SELECT CAST(max(o_orderdate) AS DATE) FROM orders);

    CREATE TEMPORARY VIEW histories AS
    SELECT o_custkey AS c_custkey, CAST(max(o_orderdate) AS DATE) AS last_order_day,
           count(*) AS n_orders, count(l_orderkey) AS n_returned
    FROM orders
    LEFT JOIN (SELECT DISTINCT l_orderkey FROM lineitem WHERE l_returnflag = 'R')
        ON l_orderkey = o_orderkey
    WHERE o_orderdate IS NOT NULL
    GROUP BY o_custkey;

    INSERT OVERWRITE DIRECTORY :out_dir '/lapsed_customers' USING parquet
    SELECT c_custkey, last_order_day, bigint(datediff(last_day, last_order_day)) AS days_silent,
           n_orders, n_returned
    FROM histories
    WHERE c_custkey IN (SELECT c_custkey FROM well_funded)
      AND datediff(last_day, last_order_day) NOT IN (SELECT int(id) FROM range(:silent_days + 1));
"""

# A command runs up to the next semicolon that is outside quoted text and comments.
_COMMENT_PATTERN = r"--[^\r\n]*|/\*.*?\*/"
_COMMAND_PATTERN = re.compile(
    rf"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|{_COMMENT_PATTERN}|[^;])+""",
    re.DOTALL,
)


class ScriptError(RuntimeError):
    """Raised when a script command fails, with the underlying Spark error as its cause."""

    def __init__(self, number: int, command: str):
        super().__init__(f"Command {number} failed: {command}")
        self.number = number


def split_script(script: str) -> list[str]:
    """Split a script into semicolon-delimited commands, skipping blank and comment-only ones."""
    commands = (command.strip() for command in _COMMAND_PATTERN.findall(script))
    return [
        command
        for command in commands
        if re.sub(_COMMENT_PATTERN, "", command, flags=re.DOTALL).strip()
    ]


def run_script(
    spark: SparkSession,
    script: str,
    data_dir: str,
    out_dir: str,
    params: Mapping[str, object] | None = None,
) -> None:
    """Run a script's commands in order against the tables in ``data_dir``, showing query results.

    ``:out_dir`` and the entries of ``params`` are available as named parameters in every command.
    The first failing command aborts the script with a ``ScriptError``. The script runs in an
    isolated session, so its views, cached views, variables and settings are discarded afterwards,
    even on failure.
    """
    params = {**(params or {}), "out_dir": out_dir.rstrip("/")}
    with side_session(spark) as session:
        for name, table in load_referenced_tables(
            session, script, data_dir, params
        ).items():
            table.createTempView(f"`{name}`")
        for number, command in enumerate(split_script(script), 1):
            bindings = {
                name: value for name, value in params.items() if f":{name}" in command
            }
            try:
                release(
                    materialize_and_show(
                        session.sql(command, args=bindings or None), command
                    )
                )
            except Exception as error:
                raise ScriptError(number, command) from error


def lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    silent_days: int = 365,
) -> DataFrame:
    """Write lapsed high-balance customers to Parquet with a SQL script and return the result.

    A customer qualifies if their balance exceeds their nation's mean positive balance and their
    last order is more than ``silent_days`` days before the latest order in the dataset.
    """
    output_path = resolve_output_dir(spark, out_dir)
    run_script(
        spark, LAPSED_CUSTOMERS_SQL, data_dir, output_path, {"silent_days": silent_days}
    )
    return spark.read.parquet(f"{output_path}/lapsed_customers")
