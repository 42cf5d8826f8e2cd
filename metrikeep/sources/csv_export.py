"""Lossless export and import of series as compressed CSV in the PostgreSQL COPY dialect.

Files have no header. Embedded quotes are doubled, null is an empty field, and an empty string is `""`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.sources.fleet import TABLE_KEY, is_permanent
from metrikeep.sources.location import Location

RECORD_COLUMNS = {"itemid": "BIGINT", "clock": "BIGINT", "ns": "INT", "value": "STRING"}
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_series_csv(
    fleet_rows: DataFrame,
    export_dir: Location,
    record_schema: Mapping[str, str] = RECORD_COLUMNS,
) -> None:
    """Export the permanent databases' text and trend series to a new directory, partitioned by table.

    Gzip is not splittable, so large tables are written as multiple files to allow parallel reads.
    """
    export_rows = fleet_rows.where(
        is_permanent() & F.col("tbl").isin(*codes.TEXT_AND_TREND_SERIES)
    )
    (
        export_rows.select(*TABLE_KEY, *record_schema)
        .hint("rebalance", *TABLE_KEY)
        .write.partitionBy(*TABLE_KEY)
        .options(**CSV_OPTIONS)
        .csv(export_dir.path, compression="gzip")
    )


def read_series_csv(
    export_dir: Location, record_schema: Mapping[str, str] = RECORD_COLUMNS
) -> DataFrame:
    """Read exported records with their server, database and table partition columns."""
    columns = dict.fromkeys(TABLE_KEY, "STRING") | dict(record_schema)
    # Spark replaces unquoted empty fields with `nullValue`, then reads any field equal to it as
    # null. To preserve empty strings, `nullValue` must be a sentinel that never occurs in the data.
    reader = export_dir.spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    records = reader.csv(
        export_dir.literal, schema=", ".join(map(" ".join, columns.items()))
    )
    return records.fillna("", TABLE_KEY).select(*columns)
