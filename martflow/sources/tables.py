"""Input tables and their explicit schemas. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.city import COMPLAINTS, CRASHES, NOISE, TRIPS

FEED_SCHEMA = "delivery_id bigint, fetched_at timestamp_ntz, payload string"

SCHEMAS = {
    **{source.table: source.schema for source in (COMPLAINTS, NOISE, CRASHES, TRIPS)},
    **{source.feed: FEED_SCHEMA for source in (COMPLAINTS, CRASHES, TRIPS)},
    "api_pages": """
        response_id bigint, extract_id bigint, interval_start timestamp_ntz,
        interval_end timestamp_ntz, page_no int, page_limit int, http_status int,
        received_at timestamp_ntz, response_body string
    """,
    "service_answers": """
        answer_id bigint, site_id bigint, source_name string, request_kind string,
        interval_start timestamp_ntz, interval_end timestamp_ntz, row_offset bigint,
        http_status int, received_at timestamp_ntz, response_body string
    """,
    "task_attempts": """
        attempt_id bigint, dag_id string, task_id string, run_id string, try_number int,
        max_tries int, task_state string, data_interval_start timestamp_ntz,
        data_interval_end timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz,
        exception_type string, exception_message string, log_url string
    """,
    "sensor_polls": """
        poll_id bigint, dag_id string, run_id string, source_name string,
        data_interval_start timestamp_ntz, polled_at timestamp_ntz, max_freshness timestamp_ntz,
        new_rows bigint, error_type string
    """,
    "source_configs": """
        source_name string, feed_table string, primary_key string, freshness_field string,
        asset_uri string, schedule string, where_filter string, soft_fail boolean
    """,
    "load_manifest": """
        source_name string, interval_start timestamp_ntz, interval_end timestamp_ntz,
        landed_at timestamp_ntz
    """,
}


def file_name(table: str) -> str:
    """Return the file or directory name of an input table."""
    return f"{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{file_name(name)}")
