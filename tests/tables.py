"""Helpers for writing test rows as Parquet tables with the declared schemas."""

import datetime
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from relaylens.sources.schemas import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_nationkey INT, c_acctbal DOUBLE",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ",
    "lineitem": "l_orderkey BIGINT, l_extendedprice DOUBLE, l_discount DOUBLE, l_returnflag STRING",
}


def at(**offset: float) -> datetime.datetime:
    """Return a naive timestamp at the given offset from 2025-03-01 00:00."""
    return datetime.datetime(2025, 3, 1) + datetime.timedelta(**offset)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _get_arrow_schema(table)), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as up to three Parquet part files and return the data directory."""
    for table in ALL_SCHEMAS:
        rows = tables.get(table, [])
        for part in range(min(len(rows), 3) or 1):
            write_rows(
                data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )
    return str(data_dir)


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    columns = ALL_SCHEMAS[table].replace("_NTZ", "").replace(":", "")
    columns = re.sub(
        r"ARRAY<(.*?)>", r"\1[]", re.sub(r"STRUCT<(.*?)>", r"STRUCT(\1)", columns)
    )
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE shape ({columns})")
        return pa.table(connection.table("shape")).schema
