"""Reader and writer options for lossless round trips through text formats."""

# These formats store no types, so they are read with the table's declared schema.
TEXT_FORMATS = ("csv", "json")

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "timestampFormat": _TIMESTAMP_FORMAT},
    "json": {"ignoreNullFields": "false", "timestampFormat": _TIMESTAMP_FORMAT},
    "orc": {},
    "parquet": {},
}

# An empty unquoted CSV field always reads as null. Setting `nullValue` to a Unicode
# noncharacter stops Spark from treating a quoted empty string in the same way.
READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\uffff",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "orc": {},
    "parquet": {},
}
