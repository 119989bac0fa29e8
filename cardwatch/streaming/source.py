"""File-source helpers shared by the streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

LINES_SCHEMA = "file_name string, line_no bigint, line string"
TXN_SCHEMA = ("transaction_id bigint, transaction_date timestamp_ntz, amount decimal(18,2), "
              "card_num string, operation_type string, operation_result string, terminal_id string, "
              "stage_dt timestamp_ntz, file_name string")
SNAPSHOT_SCHEMA = ("file_date timestamp_ntz, terminal_id string, terminal_type string, "
                   "terminal_city string, terminal_address string")
BLACKLIST_SCHEMA = "file_date timestamp_ntz, date timestamp_ntz, passport string"


def delivery_stream(spark: SparkSession, landing: str, schema: str, archive: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Stream of the Parquet delivery files dropped into ``landing``.

    With ``archive`` set, each file is moved there once its batch has
    committed, so a delivery is archived only after it is loaded.
    """
    reader = spark.readStream.schema(schema)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return q
