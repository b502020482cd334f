from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import Observation

from relaylens.plans.lineage import release
from relaylens.queries import aggregates, sql_text, user_rules
from relaylens.sources.folders import Directory, get_shared_root
from relaylens.sources.tables import read_table
from relaylens.sources.views import query_directory
from tests.tables import at


def list_shared_entries(spark):
    return Directory(spark, get_shared_root(spark)).names()


def list_view_names(spark):
    return {table.name for table in spark.catalog.listTables()}


def test_run_sql_prints_first_rows_of_returned_result(spark, small_data, capsys):
    query = "SELECT conn_id, left(uuid(), 13) AS tag FROM Relay_Connections ORDER BY conn_id DESC"
    rows = sql_text.run_sql(spark, query, small_data).collect()
    stdout = capsys.readouterr().out
    assert rows == sorted(rows, reverse=True)
    assert [row.tag in stdout for row in rows] == [
        index < 20 for index in range(len(rows))
    ]


def test_run_sql_supports_queries_without_tables(spark, small_data):
    [(value,)] = sql_text.run_sql(spark, "select random()", small_data).collect()
    assert 0 <= value < 1


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("SELECT absent FROM spark_apps", AnalysisException),
        ("SELECT executors / 0 FROM spark_apps", ArithmeticException),
    ],
)
def test_failed_statement_cleans_up_views_and_files(spark, small_data, text, error):
    before = list_view_names(spark), list_shared_entries(spark)
    with pytest.raises(error):
        sql_text.run_sql(spark, text, small_data)
    assert (list_view_names(spark), list_shared_entries(spark)) == before


def test_result_preserves_arbitrary_columns_and_release_deletes_its_files(
    spark, small_data
):
    before = list_shared_entries(spark)
    result_df = sql_text.run_sql(
        spark, "SELECT 1 AS n, 2 AS n, NULL, 'a' || 'b'", small_data
    )
    assert result_df.columns[:2] == ["n", "n"] and result_df.collect() == [
        (1, 2, None, "ab")
    ]
    release(result_df)
    assert list_shared_entries(spark) == before


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("executors IN (SELECT max_executors FROM compute_clusters)", ["a"]),
        ("executors NOT IN (SELECT max_executors FROM compute_clusters)", []),
        ("executors > (SELECT avg(executors) FROM spark_apps)", ["b"]),
        (
            "(SELECT count(*) FROM compute_clusters WHERE max_executors = executors) = 0",
            ["b", "c"],
        ),
    ],
)
def test_subqueries_follow_three_valued_logic(spark, data_folder, condition, expected):
    data_dir = data_folder(
        spark_apps=[
            {"app_id": name, "executors": n} for name, n in zip("abc", [1, 3, None])
        ],
        compute_clusters=[{"max_executors": 1}, {"max_executors": None}],
    )
    result_df = sql_text.run_sql(
        spark, f"SELECT app_id FROM spark_apps WHERE {condition}", data_dir
    )
    assert sorted(row.app_id for row in result_df.collect()) == expected


def test_run_sql_restores_existing_temp_view(spark, small_data):
    spark.range(1).createOrReplaceTempView("region")
    count_df = sql_text.run_sql(
        spark, "SELECT count(*) FROM IDENTIFIER(:t)", small_data, {"t": "region"}
    )
    assert count_df.first()[0] == 5
    assert spark.table("region").columns == ["id"]
    spark.catalog.dropTempView("region")


@pytest.mark.parametrize("fragment", ["%", "' OR 1=1 --", "\\", ":status", "{x}"])
def test_bound_parameters_are_treated_as_literals(spark, data_folder, fragment):
    defaults = {"status": "ok", "duration_ms": 500, "submitted_at": at()}
    texts = ["plain", f"a{fragment}b"]
    statements = [
        defaults | {"statement_id": n, "sql_text": text} for n, text in enumerate(texts)
    ]
    result_df = sql_text.statement_search(
        spark, data_folder(sql_statements=statements), fragment=fragment
    )
    assert [row.statement_id for row in result_df.collect()] == [1]


def test_application_totals_view_stays_registered(spark, small_data):
    above_mean_df = sql_text.applications_above_cluster_mean(spark, small_data)
    assert (
        spark.sql("SELECT * FROM application_totals").count()
        > above_mean_df.count()
        > 0
    )


def test_udf_and_udtf_stay_registered_for_sql(spark, small_data):
    user_rules.masked_tokens(spark, small_data)
    user_rules.script_commands(spark, small_data)
    masked_df = spark.sql(
        "SELECT mask_token(command) FROM split_commands('123456789; ;ab')"
    )
    assert masked_df.collect() == [("*****6789",), ("**",)]


def test_masked_tokens_accepts_custom_rule(spark, small_data):
    masked_df = user_rules.masked_tokens(spark, small_data, rule=lambda token: "hidden")
    assert masked_df.select("masked_token").distinct().collect() == [("hidden",)]


def test_column_profile_reports_rows_read_metric(spark, small_data):
    observation = Observation()
    aggregates.statement_column_profile(spark, small_data, observation)
    assert observation.get == {
        "rows_read": read_table(spark, small_data, "sql_statements").count()
    }


def test_query_directory_is_thread_safe_on_shared_session(
    spark, small_data, medium_data
):
    def count_apps(data_dir):
        return query_directory(
            spark, "SELECT count(*) FROM spark_apps", data_dir
        ).first()[0]

    data_dirs = [small_data, medium_data] * 6
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(count_apps, data_dirs))
    assert counts == [
        read_table(spark, data_dir, "spark_apps").count() for data_dir in data_dirs
    ]
