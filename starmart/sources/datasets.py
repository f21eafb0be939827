"""Input datasets, each stored in a data directory as ``<name>.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from starmart.feed import FEED_SCHEMA
from starmart.runtime import apply_sql_defaults

_FEED = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FEED_SCHEMA
)

SCHEMAS = {
    "staged_counts": _FEED,
    "feed_updates": f"update_id bigint, received_at timestamp_ntz, {_FEED}",
    "api_responses": "response_id bigint, url string, fetched_at timestamp_ntz, status_code int, body string",
    "csv_files": "file_id bigint, file_name string, csv_text string",
    "stored_provinces": "province_id bigint, province_name string",
    "stored_districts": "district_id bigint, province_id bigint, district_name string",
    "stored_monthly": "id bigint, district_id bigint, case_id int, month_label string, total bigint",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset listed in ``SCHEMAS`` from a Parquet file or directory."""
    return (
        apply_sql_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(dataset_path(data_dir, name))
    )
