"""Alternative Spark session configurations that tests are rerun under."""

from relaylens.operators.skew import MIN_PIECE_ROWS_CONF

# Force large-data code paths on small tables: no broadcast joins, no partition coalescing,
# and a low threshold for splitting skewed groups.
LARGE_DATA_CONF = {
    MIN_PIECE_ROWS_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# A session time zone with a DST transition that skips an hour on 2025-03-09.
NEW_YORK_TZ_CONF = {"spark.sql.session.timeZone": "America/New_York"}
