"""Detect new and modified files in an input table for incremental loads."""

import uuid

from pyspark.sql.functions import unix_millis

from plumbline.session import create_config_df
from plumbline.sinks.files import FileMetadata, hash_file_metadata
from plumbline.sinks.merged import MergedTable
from plumbline.sources.warehouse import Warehouse

_LEDGER_SCHEMA = "uri string, size bigint, modified_ms bigint"


class IncrementalFileBatch:
    """The `rows` from a table's files that are new or modified since the last load.

    Previously loaded rows may be included: those from a file with the same modification time as a
    new file, or all rows if the table isn't file-based. Two batches share an `identity` only if
    they have the same files. `only_adds` is true if there was a previous load and all its files
    are unchanged. The ledger stores only the last file listing, so it is no larger than the
    listing that any scan already holds.
    """

    def __init__(self, warehouse: Warehouse, name: str, ledger_dir: str):
        self._spark = warehouse.spark
        self._files = warehouse.files(name)
        self._ledger = MergedTable(self._spark, ledger_dir, _LEDGER_SCHEMA)
        # Open the table after listing its files, so that it includes every file marked as loaded.
        self.rows = warehouse.table(name)
        self.identity = uuid.uuid4().hex
        self.only_adds = False
        if self._files is not None:
            loaded_files = {FileMetadata(*row) for row in self._ledger.read().collect()}
            new_files = [file for file in self._files if file not in loaded_files]
            self.identity = hash_file_metadata(new_files)
            if loaded_files:
                self.only_adds = loaded_files.issubset(self._files)
                modified_ms = unix_millis("_metadata.file_modification_time")
                self.rows = self.rows.filter(
                    modified_ms.isin({file.modified_ms for file in new_files})
                )

    def mark_loaded(self) -> None:
        if self._files:
            listing = [file._asdict() for file in self._files]
            self._ledger.replace(create_config_df(self._spark, listing))
