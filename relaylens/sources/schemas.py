"""Explicit schemas for the session tables, so that no job relies on schema inference.

Every ``*_at`` column is a timezone-naive timestamp in UTC.
"""

SCHEMAS = {
    "compute_clusters": """
        cluster_id STRING, account_id STRING, cloud_region STRING, max_executors INT""",
    "spark_apps": """
        app_id STRING, cluster_id STRING, app_name STRING, spark_version STRING, executors INT,
        started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ""",
    "profile_files": """
        file_id BIGINT, home_id BIGINT, saved_at TIMESTAMP_NTZ, text STRING""",
    "session_requests": """
        request_id BIGINT, home_id BIGINT, file_id BIGINT, retry_of BIGINT,
        requested_at TIMESTAMP_NTZ, stopped_at TIMESTAMP_NTZ, app_id STRING, cluster_id STRING,
        token STRING, account_id STRING, profile STRING, scheme STRING, host STRING, port INT,
        bind_address STRING, ping_interval DOUBLE, use_java BOOLEAN,
        configs ARRAY<STRUCT<conf_name: STRING, conf_value: STRING>>""",
    "relay_launches": """
        launch_id BIGINT, home_id BIGINT, launched_at TIMESTAMP_NTZ, url STRING, token STRING,
        port STRING, listen_address STRING""",
    "launch_stops": """
        launch_id BIGINT, stopped_at TIMESTAMP_NTZ""",
    "relay_connections": """
        conn_id BIGINT, request_id BIGINT, app_id STRING, peer STRUCT<host: STRING, port: INT>,
        opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, outcome STRING""",
    "relay_chunks": """
        conn_id BIGINT, direction STRING, seq BIGINT, app_id STRING, read_at TIMESTAMP_NTZ,
        shipped_at TIMESTAMP_NTZ, chunk BINARY""",
    "relay_pings": """
        conn_id BIGINT, sent_at TIMESTAMP_NTZ, rtt_ms DOUBLE""",
    "ping_reports": """
        report_id BIGINT, conn_id BIGINT, sent_at TIMESTAMP_NTZ, shipped_at TIMESTAMP_NTZ,
        rtt_ms DOUBLE""",
    "relay_logs": """
        line_id BIGINT, home_id BIGINT, log_line STRING""",
    "payloads": """
        payload_id BIGINT, conn_id BIGINT, payload BINARY""",
    "sql_statements": """
        statement_id BIGINT, request_id BIGINT, app_id STRING, submitted_at TIMESTAMP_NTZ,
        shipped_at TIMESTAMP_NTZ, kind STRING, status STRING, sql_text STRING, args STRING,
        tables_read ARRAY<STRING>, duration_ms BIGINT, input_bytes BIGINT, result_rows BIGINT,
        cpu_seconds DOUBLE, stage_ms ARRAY<BIGINT>""",
}

# A byte stream is one direction of a connection; ``seq`` identifies a chunk within that stream.
STREAM_KEY = ["conn_id", "direction"]
CHUNK_KEY = [*STREAM_KEY, "seq"]
