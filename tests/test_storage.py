"""Test exports, storage layouts and the scratch directory. The fuzzed strings are synthetic."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from relaylens.plans.lineage import materialize, scratch_scope
from relaylens.sources import formats
from relaylens.sources.folders import SHARED_ROOT_CONF, get_shared_root
from tests.compare import assert_same_rows
from tests.tables import at


@pytest.fixture
def garbled(spark):
    rng = random.Random(1)
    alphabet = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "a",
        "\0",
        "\ufeff",
        "🙂",
        "NULL",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3_000)]
    texts += [None, "x" * 2_000_000]
    numbers = [None, float("nan"), float("inf"), float("-inf"), 5e-324]
    rows = [
        (text, rng.choice(numbers), at(microseconds=n), rng.choice([None, "", text]))
        for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "first STRING, number DOUBLE, time TIMESTAMP_NTZ, last STRING"
    )


@pytest.mark.parametrize("kind", ["csv", "json", "orc"])
def test_round_trip_preserves_edge_case_values(spark, garbled, tmp_path, kind):
    getattr(formats, f"write_{kind}")(garbled, str(tmp_path))
    reloaded_df = getattr(formats, f"read_{kind}")(spark, str(tmp_path), garbled.schema)
    assert_same_rows(reloaded_df.collect(), garbled.collect())


def test_text_round_trip_preserves_bom_at_start_of_each_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(formats, "RECORDS_PER_FILE", 3)
    records = ["\ufeffa", None, "\ufeffa", "b\r", "", "c\r\nd\re"] * 20
    formats.write_lines(
        spark.createDataFrame(zip(records), "text STRING"), "text", str(tmp_path)
    )
    counts = Counter(
        row.text_line for row in formats.read_lines(spark, str(tmp_path)).collect()
    )
    assert counts == {"\ufeffa": 40, **dict.fromkeys(["", *"bcde"], 20)}
    assert set(formats.count_lines_by_reader(spark, str(tmp_path)).values()) == {140}


def test_scratch_scope_releases_only_tables_materialized_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        [inner_file, *_] = materialize(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert (
        outer_df.count() == 3 and not Path(inner_file.removeprefix("file://")).exists()
    )


def test_materialize_writes_to_configured_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(SHARED_ROOT_CONF) in file for file in files)


def mock_session_without_shared_root(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_root(mock_session_without_shared_root("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_ROOT_CONF):
        get_shared_root(mock_session_without_shared_root("yarn"))
