"""Landing zone for provider responses, stored as JSON Lines and partitioned by request date.

Each line is an envelope with the `price_responses` schema; `body` holds the unmodified provider payload.
Fetching happens upstream, so the jobs need no network access or credentials.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from quotemill.functions.dates import parse_request_date
from quotemill.sources.paths import HadoopPath
from quotemill.sources.schemas import INPUT_SCHEMAS

_PARTITION_COLUMN = "requested_day"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_SCHEMA = f"{INPUT_SCHEMAS['price_responses']}, {_CORRUPT_RECORD_COLUMN} string"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "recursiveFileLookup": "true",
}


def write_responses(responses_df: DataFrame, landing_dir: HadoopPath) -> None:
    """Append responses to the landing zone. Those with an unparseable date go to the null partition."""
    dated_df = responses_df.withColumn(
        _PARTITION_COLUMN, parse_request_date(col("request_date"))
    )
    writer = (
        dated_df.hint("rebalance", _PARTITION_COLUMN)
        .write.mode("append")
        .partitionBy(_PARTITION_COLUMN)
    )
    writer.json(str(landing_dir), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def read_responses(
    landing_dir: HadoopPath, days: Iterable[date] | None = None
) -> DataFrame:
    """Read responses from the landing zone. If `days` is given, only those partitions are listed and read."""
    paths = (
        [landing_dir]
        if days is None
        else [landing_dir / f"{_PARTITION_COLUMN}={day}" for day in days]
    )
    existing = [str(path) for path in paths if path.exists()]
    return _preserve_corrupt_records(
        landing_dir.spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).json(existing)
    )


def stream_responses(landing_dir: HadoopPath, files_per_batch: int = 1000) -> DataFrame:
    """Stream responses from the landing zone, oldest files first."""
    reader = landing_dir.spark.readStream.schema(_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, **_READ_OPTIONS
    )
    return _preserve_corrupt_records(reader.json(str(landing_dir)))


def _preserve_corrupt_records(df: DataFrame) -> DataFrame:
    """Convert each corrupt record into a response with a null `response_id` and the raw line as its `body`."""
    overrides = {
        "response_id": when(isnull(_CORRUPT_RECORD_COLUMN), col("response_id")),
        "body": coalesce(_CORRUPT_RECORD_COLUMN, "body"),
    }
    return df.withColumns(overrides).drop(_CORRUPT_RECORD_COLUMN)
