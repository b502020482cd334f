import pytest

from relaylens import catalog, cli
from tests.tables import at, write_rows


def run_command(spark, *argv):
    arguments = cli.parse_arguments(list(map(str, argv)))
    arguments.action(spark, arguments)


def test_every_job_is_listed_and_has_a_description(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    for name, job in (catalog.get_batch_jobs() | catalog.get_streaming_jobs()).items():
        assert name in listing
        assert catalog.get_job_description(job).endswith(".")


def test_run_passes_options_and_writes_output_tables(spark, data_folder, tmp_path):
    data_dir = data_folder(payloads=[{"payload_id": 1, "payload": b"abcde"}])
    run_command(
        spark,
        "run",
        "payload_chunks",
        "--data",
        data_dir,
        "--out",
        tmp_path,
        "--set",
        "size=2",
    )
    for table in ("payload_chunks", "result"):
        assert spark.read.parquet(str(tmp_path / table)).count() == 3


def test_sql_binds_named_parameters(spark, small_data, capsys):
    query = "SELECT concat(:word, count(*) + :n) FROM region"
    run_command(
        spark, "sql", query, "--data", small_data, "--set", "word=it's ", "--set", "n=2"
    )
    assert "it's 7" in capsys.readouterr().out


def test_follow_resumes_from_checkpoint(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    for rtt_ms in (10.0, 15.0):
        ping = {"conn_id": 1, "sent_at": at(), "rtt_ms": rtt_ms}
        write_rows(
            input_dir / "relay_pings" / f"{rtt_ms}.parquet", "relay_pings", [ping]
        )
        run_command(
            spark,
            "follow",
            "keep_ping_health",
            "--inbox",
            input_dir,
            "--out",
            output_dir,
        )
    assert "12.5" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("option", "complaint"),
    [("size", "expected NAME=VALUE"), ("sise=3", "has no option sise")],
)
def test_rejects_invalid_option_before_starting_session(capsys, option, complaint):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["run", "payload_chunks", "--data", "d", "--set", option])
    assert complaint in capsys.readouterr().err
