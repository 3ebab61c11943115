"""Parse CSV and JSON portfolio exports from brokers into typed positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    lower,
    posexplode_outer,
    size,
    transform,
    upper,
    when,
)

from plumbline.functions.parsing import (
    split_csv_fields,
    parse_csv_header,
    parse_decimal,
    parse_json_object,
    header_position,
    split_lines,
    csv_value_at,
)
from plumbline.functions.text import trim_to_null
from plumbline.operators.relational import repartition_for_compute

POSITION_FIELDS = ("symbol", "quantity", "price", "asset_class")

_LINEAGE_COLUMNS = ["import_id", "record_no", "portfolio_id", "received_at"]


def parse_broker_imports(imports_df: DataFrame) -> DataFrame:
    """Parse imports into one row per record, with a rejection `reason` for invalid records.

    Imports are deduplicated by `import_id`. A payload with no readable records yields a single row
    with a null `record_no`, so that no import is silently dropped.
    """
    payload = col("payload")
    is_csv, is_json = (col("payload_format") == name for name in ("csv", "json"))
    csv_records = F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    # Parse elements as strings first, so that one malformed element can't invalidate the rest.
    json_records = parse_json_object(payload, "holdings array<string>")["holdings"]
    records_df = (
        imports_df.dropDuplicates(["import_id"])
        .withColumn("lines", when(is_csv, split_lines(payload)))
        .withColumn("header", parse_csv_header("lines"))
        .withColumns(
            {
                f"{name}_place": header_position(_lowercase_names("header"), name)
                for name in POSITION_FIELDS
            }
        )
        .withColumn("records", when(is_csv, csv_records).when(is_json, json_records))
        .withColumn("payload_defect", _payload_rejection_reason(is_csv | is_json))
        .withColumn("bad_payload", when(col("payload_defect").isNotNull(), payload))
        .select("*", posexplode_outer("records").alias("at", "record"))
    )

    record_schema = ", ".join(f"{name} string" for name in POSITION_FIELDS)
    raw_fields = {
        name: coalesce(
            csv_value_at("fields", f"{name}_place"), trim_to_null(f"object.{name}")
        )
        for name in POSITION_FIELDS
    }
    record_rejection_reason = (
        when(col("symbol").isNull(), "missing_symbol")
        .when(col("quantity").isNull(), "bad_quantity")
        .when(col("price").isNull(), "bad_price")
    )
    return (
        repartition_for_compute(records_df, "import_id", "at")
        .withColumn("fields", when(is_csv, split_csv_fields("record")))
        .withColumn("object", when(is_json, from_json("record", record_schema)))
        .withColumns(raw_fields)
        .withColumns(
            {
                "record_no": (col("at") + 1).cast("bigint"),
                "symbol": upper("symbol"),
                "quantity": parse_decimal("quantity"),
                "price": parse_decimal("price"),
                "asset_class": lower("asset_class"),
            }
        )
        .select(
            *_LINEAGE_COLUMNS,
            *POSITION_FIELDS,
            coalesce("payload_defect", record_rejection_reason).alias("reason"),
            coalesce("record", "bad_payload").alias("raw_text"),
        )
    )


def _lowercase_names(names_col: str) -> Column:
    return transform(names_col, lambda name: lower(name))


def _payload_rejection_reason(is_known_format: Column) -> Column:
    return (
        when(~is_known_format.eqNullSafe(True), "unknown_format")
        .when(trim_to_null("payload").isNull(), "empty_payload")
        .when(col("records").isNull(), "malformed_json")
        .when(size("records") == 0, "no_records")
    )


def get_accepted_positions(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("reason").isNull()).select(
        *_LINEAGE_COLUMNS, *POSITION_FIELDS
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("reason").isNotNull()).select(
        *_LINEAGE_COLUMNS, "raw_text", "reason"
    )


def summarize_import_statuses(records_df: DataFrame) -> DataFrame:
    """Return the accepted and rejected record counts and the overall status of each import."""
    n_accepted = col("n_accepted")
    n_rejected = col("n_rejected")
    status = (
        when(n_accepted + n_rejected == 0, "unreadable")
        .when(n_accepted == 0, "rejected")
        .when(n_rejected == 0, "accepted")
        .otherwise("partly_accepted")
    )
    n_valid = count_if(col("reason").isNull())
    counts_df = records_df.groupBy("import_id", "portfolio_id", "received_at").agg(
        n_valid.alias("n_accepted"), (count("record_no") - n_valid).alias("n_rejected")
    )
    return counts_df.withColumn("status", status)
