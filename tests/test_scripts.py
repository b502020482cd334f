import pytest

from relaylens.queries import scripts
from tests.tables import at


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';\\';' AS `a;b`; -- it's; nothing\n;; /* ; */ SELECT \";\""
    assert scripts.split_script(script) == [
        "SELECT ';\\';' AS `a;b`",
        '/* ; */ SELECT ";"',
    ]


def test_commands_can_read_views_created_earlier_in_script(
    spark, small_data, tmp_path, capsys
):
    script = """
        CREATE TEMPORARY VIEW low AS SELECT r_regionkey AS key FROM region WHERE r_regionkey < :n;
        INSERT OVERWRITE DIRECTORY :out_dir '/rest' USING parquet
        SELECT r_regionkey, (SELECT count(*) FROM low WHERE key < r_regionkey) AS n_below
        FROM region WHERE r_regionkey NOT IN (SELECT key FROM low);
        SELECT concat('stored ', count(*)) FROM low"""
    for limit in (1, 4):
        scripts.run_script(spark, script, small_data, str(tmp_path), {"n": limit})
    assert spark.read.parquet(f"{tmp_path}/rest").collect() == [(4, 4)]
    assert "stored 4" in capsys.readouterr().out


def test_failed_script_reports_command_number_and_cleans_up(
    spark, small_data, tmp_path
):
    script = """
        CACHE TABLE kept AS SELECT * FROM region;
        SELECT r_regionkey / 0 FROM kept;
        INSERT OVERWRITE DIRECTORY :out_dir '/never' USING parquet SELECT * FROM kept"""
    with pytest.raises(scripts.ScriptError, match="Command 2 failed"):
        scripts.run_script(spark, script, small_data, str(tmp_path))
    assert not list(tmp_path.iterdir())
    assert not spark.catalog.tableExists("kept")
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_lapsed_customers_must_strictly_exceed_both_thresholds(spark, data_folder):
    balances = [
        (1, 1.0),
        (1, 2.004),
        (1, 3.0),
        (1, 3.0),
        (1, 1.0),
        (1, -50.0),
        (None, 9.0),
    ]
    orders = [(1, 1), (2, 1), (2, 34.9), (2, None), (3, 35), (6, 1), (None, 400)]
    data_dir = data_folder(
        customer=[
            {"c_custkey": key, "c_nationkey": nation, "c_acctbal": balance}
            for key, (nation, balance) in enumerate(balances)
        ],
        orders=[
            {"o_orderkey": n, "o_custkey": key, "o_orderdate": day and at(days=day)}
            for n, (key, day) in enumerate(orders)
        ],
        lineitem=[
            {"l_orderkey": key, "l_returnflag": flag}
            for key, flag in zip([1, 1, 2], "RRr")
        ],
    )
    assert scripts.lapsed_customers(spark, data_dir).collect() == [
        (2, at(days=34).date(), 366, 2, 1)
    ]
