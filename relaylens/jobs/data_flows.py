"""Table lineage and downstream impact analysis, inferred from the SQL statement history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from relaylens.functions.text import ascii_lower
from relaylens.operators.joins import lookup_join
from relaylens.operators.windows import BackwardFill, apply_windows
from relaylens.plans.lineage import transfer_ownership, materialize, release
from relaylens.sources.tables import read_table

_STRING_LITERAL_PATTERN = r"'[^']*+'?"
_WRITE_TARGET_PATTERN = r"(?:\A|;)[ \t\r\n]*+(?:insert[ \t\r\n]++into|create[ \t\r\n]++table)[ \t\r\n]++([\w.]++)"
_EDGE_KEYS = ["source_table", "target_table"]


def table_lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's downstream tables, with the earliest arrival time and minimum hop count."""
    return find_reachable_tables(
        extract_lineage_edges(read_table(spark, data_dir, "sql_statements"))
    )


def extract_lineage_edges(statements: DataFrame) -> DataFrame:
    """Extract a flow (timestamped edge) from each table a statement read to each table it wrote.

    Only successful statements are used, and ``at`` is their submission time. A command writes a
    table if it starts with 'insert into' or 'create table'. Commands are delimited by semicolons
    outside single-quoted literals. Table names are lowercased (ASCII only).
    """
    normalized_sql = ascii_lower(
        regexp_replace("sql_text", _STRING_LITERAL_PATTERN, "''")
    )
    target_tables = regexp_extract_all(normalized_sql, lit(_WRITE_TARGET_PATTERN), 1)
    return (
        statements.filter(col("status") == "ok")
        .withColumn("target_table", explode(target_tables))
        .withColumn("read", explode(array_compact("tables_read")))
        .select(ascii_lower("read"), "target_table", "submitted_at")
        .toDF(*_EDGE_KEYS, "at")
    )


def find_reachable_tables(flows: DataFrame) -> DataFrame:
    """Find pairs of distinct tables connected by a path of flows with strictly increasing times.

    ``reached_at`` is the earliest arrival time and ``n_hops`` the shortest path length; they may
    come from different paths. Each iteration extends by one hop only the paths that improved a
    pair's earliest arrival, since any flow that can follow a later arrival can also follow an
    earlier one. Paths are therefore never enumerated, and there is one row per pair.
    """
    flows = materialize(flows.filter("source_table != target_table").distinct())
    edges = materialize(
        flows.groupBy(_EDGE_KEYS).agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at")
        )
    )
    n_hops = 1
    one_hop = lit(1).cast("long").alias("n_hops")
    direct_paths = edges.select(
        *_EDGE_KEYS, col("first_at").alias("reached_at"), one_hop
    )
    reachable = materialize(direct_paths.withColumn("improved", lit(True)))
    while not (frontier := reachable.filter("improved")).isEmpty():
        n_hops = n_hops + 1
        previous = reachable
        candidates = materialize(_expand_frontier(frontier, edges))
        extended_paths = _join_next_flows(candidates, flows).withColumn(
            "n_hops", lit(n_hops)
        )
        previous_reached_at = F.min(when(col("n_hops") < n_hops, col("reached_at")))
        reachable = materialize(
            previous.drop("improved")
            .unionByName(extended_paths)
            .groupBy(_EDGE_KEYS)
            .agg(
                F.min("reached_at").alias("reached_at"),
                F.min("n_hops").alias("n_hops"),
                (~F.min("reached_at").eqNullSafe(previous_reached_at)).alias(
                    "improved"
                ),
            )
        )
        release(previous, candidates)
    release(flows, edges)
    return transfer_ownership(reachable, reachable.drop("improved"))


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each arrival at a ``via`` table to the outgoing edges that have a later flow."""
    arrivals = frontier.select(
        "source_table", col("target_table").alias("via"), "reached_at"
    )
    outgoing_edges = edges.withColumnRenamed("source_table", "via")
    return (
        lookup_join(arrivals, outgoing_edges, ["via"], ["source_table"], "inner")
        .filter("last_at > reached_at AND source_table != target_table")
        .drop("last_at")
    )


def _join_next_flows(candidates: DataFrame, flows: DataFrame) -> DataFrame:
    """As-of join each arrival to its edge's next flow, skipping the lookup if that is the first."""
    precedes_first_flow = col("reached_at") < col("first_at")
    timeline = (
        candidates.filter(~precedes_first_flow)
        .select("via", "target_table", col("reached_at").alias("at"), "source_table")
        .unionByName(
            flows.withColumnRenamed("source_table", "via"), allowMissingColumns=True
        )
    )
    # Flow rows have a null source_table here, so they sort before arrivals with the same timestamp.
    is_flow = col("source_table").isNull()
    window_exprs = {"reached_at": BackwardFill(when(is_flow, col("at")))}
    backfilled = apply_windows(
        timeline, ["via", "target_table"], ["at", "source_table"], window_exprs
    )
    first_flow_matches = candidates.filter(precedes_first_flow).select(
        *_EDGE_KEYS, "first_at"
    )
    return (
        backfilled.filter(~is_flow)
        .select(*_EDGE_KEYS, "reached_at")
        .union(first_flow_matches)
    )
