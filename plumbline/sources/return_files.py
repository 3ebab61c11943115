"""Parses vendor return CSV files with varying headers into the standard schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode_outer, when

from plumbline.functions.parsing import (
    split_csv_fields,
    parse_csv_header,
    parse_decimal,
    parse_iso_date,
    header_position,
    split_lines,
    csv_value_at,
)
from plumbline.operators.relational import repartition_for_compute

STATUS_OK = "ok"

# Accepted header names for each field, in order of precedence.
HEADER_ALIASES = {
    "date": ("AS_OF_DATE",),
    "id": ("BENCHMARK_ID",),
    "return": ("DAILY_RETURN", "RETURN"),
}


def parse_return_files(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with file metadata, `line_no`, `raw_text` and `status`.

    The status is 'ok' or the first validation error. `as_of_date`, `benchmark_id` and `return` are
    populated only for 'ok' lines. Files are deduplicated by `file_id`.
    """
    header_positions = {
        f"{field}_place": coalesce(
            *(header_position("header", name) for name in aliases)
        )
        for field, aliases in HEADER_ALIASES.items()
    }
    raw_values = {
        f"{field}_text": csv_value_at("fields", f"{field}_place")
        for field in HEADER_ALIASES
    }
    parsed_values = {
        "as_of_date": parse_iso_date("date_text"),
        "benchmark_id": col("id_text"),
        "return": parse_decimal("return_text"),
    }
    status = (
        when(sum(map(col, header_positions)).isNull(), "missing_column")
        .when(col("as_of_date").isNull(), "bad_date")
        .when(col("benchmark_id").isNull(), "bad_id")
        .when(col("return").isNull() & col("return_text").isNotNull(), "bad_return")
        .otherwise(STATUS_OK)
    )
    lines = (
        files.dropDuplicates(["file_id"])
        .withColumn("lines", split_lines("csv_text"))
        .withColumn("header", parse_csv_header("lines"))
        .withColumns(header_positions)
        .select("*", posexplode_outer("lines").alias("at", "raw_text"))
        .filter((col("at") > 0) & (col("raw_text") != ""))
    )
    return (
        repartition_for_compute(lines, "file_id", "at")
        .withColumn("fields", split_csv_fields("raw_text"))
        .withColumns(raw_values)
        .withColumns(parsed_values)
        .withColumn("status", status)
        .select(
            "file_id",
            "file_name",
            "received_at",
            (col("at") + 1).cast("bigint").alias("line_no"),
            "raw_text",
            "status",
            *(
                when(col("status") == STATUS_OK, col(name)).alias(name)
                for name in parsed_values
            ),
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source metadata, raw text and rejection `reason`."""
    source_cols = ["file_id", "file_name", "received_at", "line_no", "raw_text"]
    return lines.filter(col("status") != STATUS_OK).select(
        *source_cols, col("status").alias("reason")
    )
