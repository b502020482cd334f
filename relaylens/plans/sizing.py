"""Size-based planning decisions: broadcast eligibility and partition counts."""

from pyspark.sql import DataFrame

from relaylens.session import get_shuffle_partitions

# Minimum input size that justifies the overhead of a task.
TASK_BYTES = 1024 * 1024
# Python throughput is much lower, so a much smaller input justifies a task.
PYTHON_TASK_BYTES = 32 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate without running a job; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def estimate_num_partitions(df: DataFrame, bytes_per_task: int = TASK_BYTES) -> int:
    """Choose a partition count for a stage that AQE cannot size, such as a stateful one.

    Targets one partition per ``bytes_per_task``, with a minimum of two, capped at the session's
    shuffle partition count.
    """
    partitions_by_size = max(estimate_size_bytes(df) // bytes_per_task, 2)
    return min(get_shuffle_partitions(df.sparkSession), partitions_by_size)
