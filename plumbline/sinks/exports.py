"""File exports for dashboards and other systems."""

from pyspark.sql import DataFrame

from plumbline.sinks.files import StorageDirectory
from plumbline.sources.formats import READ_OPTIONS, WRITE_OPTIONS


def export_table(
    rows: DataFrame, output_dir: str, name: str, file_format: str
) -> DataFrame:
    """Overwrite the `<name>.<format>` export directory with `rows` and read it back.

    Nulls, empty strings, quotes, padding, line breaks and microseconds are all preserved. The
    previous export stays in place until the new one is fully written.
    """
    storage = StorageDirectory(rows.sparkSession, output_dir)
    target_dir = f"{name}.{file_format}"
    staging_dir = storage.new_draft()
    rows.write.options(**WRITE_OPTIONS[file_format]).save(
        storage.path(staging_dir), file_format
    )
    storage.swap_in(staging_dir, target_dir)
    reader = rows.sparkSession.read.schema(rows.schema).options(
        **READ_OPTIONS[file_format]
    )
    return reader.load(storage.path(target_dir), file_format)
