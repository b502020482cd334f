"""Models that train on rows before a cutoff and score the rows from the cutoff on.

Each job writes a Spark ML ``PipelineModel``, its predictions, and its evaluation metrics.
"""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from relaylens.functions.clock import timestamp_literal
from relaylens.functions.numbers import coalesce_zero
from relaylens.jobs import settings
from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import materialize
from relaylens.sources.folders import resolve_output_dir
from relaylens.sources.tables import read_distinct_statements, read_table, write_table

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2025-03-17"

_STATEMENT_TYPES = ("insert", "create", "describe")
_COSTLY_CLAUSES = ("join", "group by")
# Knots of the linear spline on input size: the points where its slope may change.
_SIZE_KNOTS = {"64kb": 2**16, "4mb": 2**22, "256mb": 2**28}
_PROBABILITY_RANGE = (1e-6, 1 - 1e-6)
_SCORE_DECIMALS = 6
# Strength of the L2 prior that shrinks coefficients toward zero, as a number of connections.
_DROP_PRIOR_WEIGHT = 8.0
_NUM_HASH_FEATURES = 4_096


def statement_runtime_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a runtime model and predict durations for statements submitted from ``cutoff`` on.

    Fits a linear regression of log duration on features known at submission. The normal equation
    solver needs one pass over the training rows. Predictions are clipped to the range of training
    durations, and are null if there are no training rows.
    """
    output_dir = f"{resolve_output_dir(spark, out_dir)}/statement_runtime_model"
    examples, feature_cols = _build_runtime_features(spark, data_dir, cutoff)
    train_df = examples.filter(col("is_past") & col("label").isNotNull())
    test_df = examples.filter(~col("is_past"))
    label_range = train_df.agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    ).first()
    if label_range.low is None:
        scored = test_df.withColumn("log_ms", lit(None).cast("double"))
    else:
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        regression = LinearRegression(solver="normal", regParam=1e-3)
        model = _fit_and_save(
            Pipeline(stages=[assembler, regression]), train_df, output_dir
        )
        scored = model.transform(test_df).withColumn(
            "log_ms", _clip_and_round("prediction", label_range)
        )

    predictions = write_table(
        scored.select(
            "statement_id", exp("log_ms").alias("predicted_ms"), "duration_ms"
        ),
        f"{output_dir}/predictions",
    )
    log_error = log("predicted_ms") - log("duration_ms")
    _write_evaluation(
        predictions,
        output_dir,
        n_scored=count(log_error),
        rms_log_error=sqrt(avg(log_error**2)),
    )
    return predictions.drop("duration_ms")


def connection_drop_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a drop classifier on settings and region; score connections opened from ``cutoff`` on.

    All features are categorical, so the training rows are pre-aggregated into a count per
    combination. The logistic regression iterates over those weighted rows, so the cost of an
    iteration does not depend on the number of connections.
    """
    output_dir = f"{resolve_output_dir(spark, out_dir)}/connection_drop_model"
    examples, feature_cols = _build_drop_features(spark, data_dir, cutoff)
    observed = examples.filter(col("is_past") & col("label").isNotNull())
    # Add one synthetic row per class (dropped, closed) so the fit is defined if either is missing.
    synthetic = spark.range(0, 2, 1, 1).select(col("id").cast("double").alias("label"))
    train_df = observed.unionByName(synthetic, allowMissingColumns=True)
    weighted_train_df = materialize(train_df.groupBy(*feature_cols, "label").count())

    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_DROP_PRIOR_WEIGHT / train_df.count(), tol=1e-4
    )
    model = _fit_and_save(
        Pipeline(stages=[hasher, regression]), weighted_train_df, output_dir
    )

    probability = _clip_and_round(
        vector_to_array(col("probability"))[1], _PROBABILITY_RANGE
    )
    scored = model.transform(examples.filter(~col("is_past")))
    predictions = write_table(
        scored.select("conn_id", probability.alias("drop_probability"), "label"),
        f"{output_dir}/predictions",
    )
    likelihood = 1 - F.abs(col("label") - col("drop_probability"))
    _write_evaluation(
        predictions, output_dir, n_scored=count("label"), log_loss=avg(-log(likelihood))
    )
    return predictions.drop("label")


def _build_runtime_features(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, list[str]]:
    """Return one row of numeric features per statement, and the feature column names."""
    log_bytes = log1p(greatest("input_bytes", lit(0)))
    statement_features = {
        "log_bytes": log_bytes,
        **{
            f"log_bytes_over_{name}": greatest(log_bytes - math.log(size), lit(0))
            for name, size in _SIZE_KNOTS.items()
        },
        "bytes_unknown": col("input_bytes").isNull(),
        "log_tables": log1p(array_size("tables_read")),
        **{
            f"is_{kind}": col("kind").rlike(rf"(?i)\A{kind}\z")
            for kind in _STATEMENT_TYPES
        },
        **{
            f"has_{clause.replace(' ', '_')}": col("sql_text").rlike(
                rf"(?i)\b{clause}\b"
            )
            for clause in _COSTLY_CLAUSES
        },
    }
    app_features = {
        "log_executors": log(greatest("executors", lit(1))),
        "executors_unknown": col("executors").isNull().cast("double"),
    }
    statements = read_distinct_statements(
        spark,
        data_dir,
        "app_id",
        "duration_ms",
        (col("submitted_at") < timestamp_literal(cutoff)).alias("is_past"),
        *(
            coalesce_zero(value.cast("double")).alias(name)
            for name, value in statement_features.items()
        ),
    )
    executor_counts = read_table(spark, data_dir, "spark_apps").select(
        "app_id", "executors"
    )
    examples = lookup_join(
        statements, executor_counts, ["app_id"], ["statement_id"]
    ).withColumns(app_features | {"label": log("duration_ms")})
    return materialize(examples.drop("app_id", "executors")), [
        *statement_features,
        *app_features,
    ]


def _build_drop_features(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, list[str]]:
    """Return one row of categorical features per connection, and the feature column names."""
    features = {
        "keepalive": settings.expects_pings(),
        "java_bridge": settings.get_setting("use_java"),
        "encrypted": settings.get_setting("scheme").rlike(r"(?i)\Awss\z"),
        "has_port": settings.get_setting("port") != settings.NO_PORT,
        "cloud_region": col("cloud_region"),
    }
    regions = read_table(spark, data_dir, "compute_clusters").select(
        "cluster_id", "cloud_region"
    )
    requests = read_table(spark, data_dir, "session_requests").select(
        "request_id", "cluster_id", "scheme", "port", "ping_interval", "use_java"
    )
    connections = read_table(spark, data_dir, "relay_connections")
    with_settings = lookup_join(connections, requests, ["request_id"], ["conn_id"])
    outcome = col("outcome")
    examples = lookup_join(with_settings, regions, ["cluster_id"], ["conn_id"]).select(
        "conn_id",
        (col("opened_at") < timestamp_literal(cutoff)).alias("is_past"),
        when(outcome == "dropped", 1.0).when(outcome == "closed", 0.0).alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    return materialize(examples), list(features)


def _fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, output_dir: str
) -> PipelineModel:
    """Fit, save and reload the model; a freshly fit one would serialize its session into tasks."""
    pipeline.fit(train_df).write().overwrite().save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")


def _clip_and_round(value: Column | str, bounds: tuple[float, float]) -> Column:
    """Clip a score to ``bounds`` and round off the digits that vary with summation order."""
    low, high = bounds
    return F.round(least(greatest(value, lit(low)), lit(high)), _SCORE_DECIMALS)


def _write_evaluation(
    predictions: DataFrame, output_dir: str, **metrics: Column
) -> None:
    summary = predictions.agg(*(metric.alias(name) for name, metric in metrics.items()))
    logger.info(
        "%s: %s",
        output_dir,
        write_table(summary, f"{output_dir}/metrics").first().asDict(),
    )
