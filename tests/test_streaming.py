"""Streaming tests with hand-written input, a restart after each delivery and mid-batch failures."""

import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from relaylens.sources.folders import Directory
from relaylens.streaming import forwarding, ingest, outages, upserts, windows
from relaylens.streaming.copies import drop_nearby_duplicates
from relaylens.streaming.feeds import read_feed
from relaylens.streaming.runs import StreamRun
from relaylens.streaming.tables import AppendOnlyTable, LayeredTable, UpsertTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import at, write_rows


class StreamingHarness:
    """Manages one input directory per table and a single job directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = itertools.count()
        self.run = StreamRun(str(base_dir / "job"))

    def deliver(self, table, *rows):
        write_rows(
            self.folder / table / f"{next(self.numbers)}.parquet", table, list(rows)
        )
        return read_feed(self.spark, table, str(self.folder / table))

    def after(self, job, table, *rows):
        """Write the rows to a new input file, restart the job and return its sorted result."""
        return sorted(map(tuple, job(self.deliver(table, *rows), self.run).collect()))

    def state(self, **options):
        reader = self.spark.read.format("statestore").options(**options)
        return reader.load(self.run.path("checkpoint"))


@pytest.fixture
def stream(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture
def break_commit(monkeypatch):
    """Return a function that makes a table's next commit fail after its data has been written."""
    real_publish = Directory.publish_text
    real_append = AppendOnlyTable.append
    tables_to_fail = []

    def append_or_fail(table, df, batch_id):
        real_append(table, df, batch_id)
        if tables_to_fail and table._folder.path.endswith(f"/{tables_to_fail[0]}"):
            os.remove(f"{table._folder.path}/batch={batch_id}/_SUCCESS")
            raise OSError(f"stopped before committing {tables_to_fail.pop()}")

    def publish_or_fail(directory, name, text):
        if tables_to_fail and directory.path.endswith(f"/{tables_to_fail[0]}/commits"):
            raise OSError(f"stopped before committing {tables_to_fail.pop()}")
        real_publish(directory, name, text)

    monkeypatch.setattr(Directory, "publish_text", publish_or_fail)
    monkeypatch.setattr(AppendOnlyTable, "append", append_or_fail)
    return tables_to_fail.append


def chunk(seq, data=b"x", **when):
    timestamps = {"read_at": at(**when), "shipped_at": at(**when)}
    return {
        "conn_id": 1,
        "direction": "up",
        "seq": seq,
        "app_id": "a",
        "chunk": data,
        **timestamps,
    }


def statement(number, app_id="a", shipped_at=None, **when):
    timestamps = {"submitted_at": at(**when), "shipped_at": shipped_at or at(**when)}
    return {"statement_id": number, "request_id": 1, "app_id": app_id, **timestamps}


def connection(number, **when):
    return {"conn_id": number, "request_id": 1, "app_id": "a", "opened_at": at(**when)}


@pytest.mark.parametrize("table", ["cursors", "held"])
def test_forwards_chunks_in_order_exactly_once_after_failure(
    spark, stream, break_commit, table
):
    def run_batch(*chunks):
        return stream.after(forwarding.forward_in_order, "relay_chunks", *chunks)[0][2:]

    assert run_batch(chunk(0), chunk(2, b"cc"), chunk(2, b"cc"), chunk(-1)) == (
        1,
        1,
        "waiting",
        1,
    )
    break_commit(table)
    with pytest.raises(StreamingQueryException, match="stopped before committing"):
        run_batch(chunk(1), chunk(0))
    assert run_batch() == (3, 4, "open", 0)
    assert run_batch(chunk(4, b""), chunk(5)) == (3, 4, "waiting", 2)
    assert run_batch(chunk(3)) == (4, 5, "ended", 0)
    assert run_batch(chunk(1), chunk(6)) == (4, 5, "ended", 0)

    forwarded_df = spark.read.parquet(stream.run.path("forwarded")).orderBy(
        "batch", "seq"
    )
    assert [row.seq for row in forwarded_df.collect()] == [0, 1, 2, 3]


def test_daily_totals_deduplicate_and_rewrite_only_affected_partitions(
    stream, break_commit
):
    def run_batch(*chunks):
        return upserts.keep_daily_traffic(
            stream.deliver("relay_chunks", *chunks), stream.run
        )

    def list_first_day_files(df):
        return [file for file in df.inputFiles() if "2025-03-01" in file]

    files_before = list_first_day_files(run_batch(chunk(0), chunk(1, days=1)))
    break_commit("totals")
    with pytest.raises(StreamingQueryException, match="stopped before committing"):
        run_batch(chunk(1, days=1), chunk(2, b"yy", days=1), chunk(2, b"yy", days=1))
    totals_df = run_batch(chunk(2, b"yy", days=1))
    assert_same_rows(
        totals_df.select("n_chunks", "n_bytes").collect(), [(1, 1), (2, 3)]
    )
    assert list_first_day_files(totals_df) == files_before != []


@pytest.mark.parametrize(
    ("job", "table", "make_row", "count"),
    [
        (upserts.keep_daily_traffic, "relay_chunks", chunk, "n_chunks"),
        (windows.keep_hourly_traffic, "relay_chunks", chunk, "n_rows"),
        (windows.keep_busy_spells, "sql_statements", statement, "n_statements"),
        (upserts.keep_application_records, "sql_statements", statement, "n_reports"),
    ],
)
def test_retry_of_committed_but_uncheckpointed_batch_is_idempotent(
    stream, monkeypatch, job, table, make_row, count
):
    real_publish = Directory.publish_text

    def commit_then_fail(*args):
        real_publish(*args)
        raise OSError("stopped after committing")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Directory, "publish_text", commit_then_fail)
        stream.after(job, table, make_row(0))
    totals_df = job(stream.deliver(table, make_row(1)), stream.run)
    assert totals_df.select(count).collect() == [(2,)]


def test_stale_file_does_not_restore_deleted_profiles(stream):
    def run_batch(file_id, hour, text):
        file = {
            "file_id": file_id,
            "home_id": 1,
            "saved_at": at(hours=hour),
            "text": text,
        }
        return stream.after(upserts.keep_current_profiles, "profile_files", file)

    # The tokens are dummy test values.
    assert run_batch(5, 1, "[a]\ntoken=t\n[b]") == [
        (1, "a", 5, "t", None),
        (1, "b", 5, None, None),
    ]
    assert run_batch(6, 1, "[a]\ntoken=u") == [(1, "a", 6, "u", None)]
    assert run_batch(1, 3, None) == []
    assert run_batch(9, 2, "[a]\ntoken=v") == []


def test_latest_statement_is_recovered_after_failed_commit(stream, break_commit):
    def run_batch(*statements):
        return stream.after(
            upserts.keep_latest_statements, "sql_statements", *statements
        )[0][1]

    assert run_batch(statement(1, hours=1)) == 1
    break_commit("sessions")
    with pytest.raises(StreamingQueryException, match="stopped before committing"):
        run_batch(statement(2, hours=2))
    assert run_batch(statement(3, hours=0)) == 2


def test_inactive_application_is_marked_idle_and_still_counts_late_rows(stream):
    def run_batch(*statements):
        rows = stream.after(
            upserts.keep_application_records, "sql_statements", *statements
        )
        return {
            app_id: (n_reports, is_idle) for app_id, n_reports, _, _, is_idle in rows
        }

    assert run_batch(statement(1), statement(2, "b", hours=72, seconds=0.9))["a"] == (
        1,
        False,
    )
    assert run_batch(statement(3, "b", hours=72, seconds=1))["a"] == (1, True)
    assert run_batch(statement(4, days=-9)) == {"a": (2, True), "b": (2, False)}


def test_late_statement_merges_session_windows_at_exact_gap_duration(stream):
    def run_batch(*statements):
        return [
            row[1:]
            for row in stream.after(
                windows.keep_busy_spells, "sql_statements", *statements
            )
        ]

    assert len(run_batch(statement(1), statement(2, minutes=60))) == 2
    assert run_batch(statement(1), statement(3, minutes=30)) == [
        (at(), at(minutes=90), 3)
    ]


def test_finalized_hourly_window_is_emitted_once_and_ignores_late_rows(stream):
    def run_batch(*chunks):
        return stream.after(windows.publish_final_hours, "relay_chunks", *chunks)

    assert run_batch(chunk(0), chunk(1, hours=2, microseconds=-1)) == []
    assert run_batch(chunk(2), chunk(3, hours=2)) == [(at(), 2, 2)]
    published = run_batch(chunk(4), chunk(5, hours=1), chunk(6, hours=3))
    assert published == [(at(), 2, 2), (at(hours=1), 2, 2)]


def test_deduplicates_redeliveries_and_evicts_expired_state(stream):
    def run_batch(*statements):
        return [
            row[0]
            for row in stream.after(
                ingest.drop_redeliveries, "sql_statements", *statements
            )
        ]

    just_under_one_hour = statement(2, hours=1, microseconds=-1)
    assert run_batch(statement(1), just_under_one_hour) == [1, 2]
    assert run_batch(statement(1), statement(3, shipped_at=at(), days=-3)) == [1, 2, 3]
    assert run_batch(just_under_one_hour, statement(4, days=1)) == [1, 2, 3, 4]
    assert run_batch(statement(4, days=1)) == [1, 2, 3, 4]
    assert stream.state().count() == 1


def test_stream_stream_join_handles_either_side_lagging_and_evicts_expired_state(
    stream,
):
    def run_batch(connections, statements):
        connections_df = stream.deliver("relay_connections", *connections)
        statements_df = stream.deliver("sql_statements", *statements)
        rows = ingest.pair_with_early_statements(
            connections_df, statements_df, stream.run
        ).collect()
        return sorted((row.conn_id, row.statement_id) for row in rows)

    at_upper_bound = statement(1, seconds=90)
    assert run_batch([connection(1, seconds=30), connection(2, days=2)], []) == []
    assert run_batch(
        [], [at_upper_bound, statement(2, seconds=90, microseconds=1)]
    ) == [(1, 1)]
    assert run_batch(
        [], [at_upper_bound, statement(3, days=4), statement(4, days=9)]
    ) == [(1, 1)]
    assert run_batch([connection(3, days=4), connection(4, days=10)], []) == [
        (1, 1),
        (3, 3),
    ]

    # The watermark advances only when both streams do, and takes effect in the next micro-batch.
    run_batch([connection(5, days=20)], [statement(5, days=20, minutes=5)])
    assert run_batch([], [statement(6, days=20)]) == [(1, 1), (3, 3), (5, 6)]
    assert {
        row.conn_id for row in stream.state(joinSide="left").select("value.*").collect()
    } == {5}


def test_malformed_lines_are_quarantined_unchanged(spark, stream):
    # The truncated line is synthetic test data.
    lines = [
        "2025-03-01T09:05:00.250 DEBUG  closed",
        "2025-03-01T09:05:00.250 DEB",
        None,
    ]
    records = [
        {"line_id": n, "home_id": 7, "log_line": line} for n, line in enumerate(lines)
    ]
    stream.after(ingest.sort_log_lines, "relay_logs", *records)
    quarantine = spark.read.parquet(stream.run.path("quarantine"))
    assert_same_rows(
        quarantine.select("line_id", "log_line").collect(), [(1, lines[1]), (2, None)]
    )
    assert spark.read.parquet(stream.run.path("events")).count() == 1


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, small_data, tmp_path):
    for _ in range(2):
        ingested_df = ingest.ingested_chunks(spark, small_data, str(tmp_path))
    assert_matches_sql(ingested_df, ingest.ingested_chunks, small_data)
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3
    assert spark.streams.active == []


def test_upsert_table_drops_empty_partitions_and_deletes_superseded_files(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), "id BIGINT", col("id") % 2, retained_batches=1
    )
    assert table.read().collect() == []
    table.replace(["0", "1"], spark.range(4), 0)
    table.replace(["1"], spark.range(5, 6), 1)
    table.replace(["1"], spark.range(0), 2)
    assert sorted(table.read().collect()) == [(0,), (2,)]
    assert sorted(table.read(before=2).collect()) == [(0,), (2,), (5,)]
    remaining = sorted(
        (path.parent.name[:7], path.name) for path in tmp_path.glob("*/part=*")
    )
    assert remaining == [("batch-0", "part=0"), ("batch-1", "part=1")]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.replace(["0"], spark.range(0), 0)


def test_ingests_file_with_old_modification_time(stream):
    stream.after(ingest.store_chunks, "relay_chunks", chunk(0))
    chunks_df = stream.deliver("relay_chunks", chunk(1))
    os.utime(stream.folder / "relay_chunks" / "1.parquet", (86_400, 86_400))
    assert ingest.store_chunks(chunks_df, stream.run).count() == 2


def test_outage_times_out_when_only_other_connections_ping(spark, stream):
    def run_batch(*pings, delay_minutes=0):
        rows = [
            {
                "conn_id": conn_id,
                "sent_at": at(minutes=n),
                "shipped_at": at(minutes=n + delay_minutes),
            }
            | {"rtt_ms": rtt_ms}
            for conn_id, n, rtt_ms in pings
        ]
        return stream.after(outages.report_outages, "ping_reports", *rows)

    timed_out = (1, at(), at(minutes=3), 2, False)
    recovered = (3, at(), at(minutes=1), 1, True)
    assert [row[-1] for row in run_batch((1, 0, None), (2, 0, None), (3, 0, None))] == [
        False
    ] * 3
    run_batch((1, 2, None), (2, 0.5, 9.0), (3, 5, 9.0), delay_minutes=60)
    assert run_batch((4, 126, 9.0)) == [(*timed_out, False), (*recovered, True)]
    assert run_batch((4, 128, 9.0)) == [(*timed_out, True), (*recovered, True)]
    assert stream.state().count() == 1

    assert run_batch((1, 2, 9.0), delay_minutes=60.01) == [
        (*timed_out, True),
        (*recovered, True),
    ]
    late_df = spark.read.parquet(stream.run.path("late_reports"))
    assert late_df.select("conn_id", "sent_at", "rtt_ms").collect() == [
        (1, at(minutes=2), 9.0)
    ]


def test_compaction_bounds_layer_count_and_retains_previous_run_directories(
    spark, tmp_path
):
    def open_table():
        return LayeredTable(
            spark, str(tmp_path), "id BIGINT", lambda df: df.distinct(), 2
        )

    open_table().add(spark.range(0, 2, 1, 1), 0)
    [first_run_dir], table = tmp_path.glob("batch-*"), open_table()
    for batch_id in range(1, 20):
        table.add(spark.range(batch_id, batch_id + 2, 1, 1), batch_id)
        assert len(list(tmp_path.glob("batch-*"))) <= 9
    assert sorted(row.id for row in table.read().collect()) == list(range(21))
    assert table.read(before=18).count() == 19
    assert table.superseded_folders() == [str(first_run_dir)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (forwarding.forward_in_order, "relay_chunks"),
        (windows.keep_busy_spells, "sql_statements"),
        (upserts.keep_application_records, "sql_statements"),
        (upserts.keep_latest_statements, "sql_statements"),
    ],
)
def test_single_row_batch_does_not_rewrite_existing_rows(stream, job, table):
    def make_row(number):
        if table == "relay_chunks":
            return chunk(1 + number) | {"conn_id": number % 500}
        return statement(number, str(number)) | {"request_id": number}

    stream.after(job, table, *map(make_row, range(2_000)))
    files_before = set(stream.folder.glob("job/**/*.parquet"))
    stream.after(job, table, make_row(2_000))
    new_files = set(stream.folder.glob("job/**/*.parquet")) - files_before
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 2


def test_drops_most_duplicates_before_shuffle(spark):
    ids = F.when(col("id") % 1_000 == 0, col("id")).otherwise(-1)
    deduped = drop_nearby_duplicates(
        spark.range(0, 100_000, 1, 2).select(ids.alias("id")), "id"
    ).collect()
    assert {row.id for row in deduped} == {-1, *range(0, 100_000, 1_000)}
    assert len(deduped) <= 110


def test_enrichment_splits_skewed_join_key_across_tasks(spark, stream, data_folder):
    inventory_dir = data_folder(spark_apps=[{"app_id": "hot", "cluster_id": "c"}])
    for start in range(0, 40_000, 5_000):
        rows = [
            statement(n, "hot" if n % 2 else str(n))
            for n in range(start, start + 5_000)
        ]
        statements_df = stream.deliver("sql_statements", *rows)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "32",
    }
    enriched_df = ingest.add_owners(
        statements_df, stream.run.preferring(skew_join_conf), inventory_dir
    )
    per_file = (
        enriched_df.filter("cluster_id = 'c'")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert len(per_file) > 2 and sum(count for _, count in per_file) == 20_000
