"""Small-file I/O on any file system Spark is configured for: local, HDFS or object store."""

import hashlib
import json
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileMetadata(NamedTuple):
    uri: str
    size: int
    modified_ms: int


def get_file_metadata(spark: SparkSession, uris: Collection[str]) -> list[FileMetadata]:
    """Return file sizes and modification times, sorted by URI, listing each directory once."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    uri_lookup = {tuple(uri.rsplit("/", 1)): uri for uri in uris}
    files = []
    for parent in {parent for parent, _ in uri_lookup}:
        parent_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(parent))
        for status in parent_path.getFileSystem(hadoop_conf).listStatus(parent_path):
            name = status.getPath().toUri().getRawPath().rsplit("/", 1)[1]
            if uri := uri_lookup.get((parent, name)):
                files.append(
                    FileMetadata(uri, status.getLen(), status.getModificationTime())
                )
    return sorted(files)


def hash_file_metadata(files: list[FileMetadata]) -> str:
    return hashlib.sha256(repr(files).encode()).hexdigest()


def resolve_path(root: str, location: str) -> str:
    """Resolve `location` against `root`, leaving absolute paths and URIs unchanged."""
    return (
        location
        if location.startswith("/") or ":/" in location
        else f"{root}/{location}"
    )


class StorageDirectory:
    """A directory for reports, feeds and marker files. Use Spark's writers for bulk data."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.root).getFileSystem(self._configuration)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI.

        A catalog would resolve a relative path against its own warehouse directory.
        """
        return self._locate(name).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._locate(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted names of non-hidden entries in `subdir`, or `[]` if it is missing."""
        if not self.exists(subdir):
            return []
        statuses = self._system.listStatus(self._locate(subdir))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str, replace: bool = True) -> None:
        """Write to a temporary file and rename it, so that readers never see a partial write.

        With `replace=False`, the call fails if the file already exists.
        """
        target_path = self._locate(name)
        temp_path = self._path_class(
            target_path.getParent(), f".{uuid.uuid4().hex}.tmp"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context_class = self._java_class("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            self._system.getUri(), self._configuration
        )
        context.rename(temp_path, target_path, options)

    def read_json(self, name: str) -> dict:
        """Read a JSON object, or return an empty dict if the file doesn't exist."""
        return json.loads(self.read_text(name)) if self.exists(name) else {}

    def write_json(self, name: str, value: dict) -> None:
        self.write_text(name, json.dumps(value, indent=2, default=str))

    def new_draft(self) -> str:
        """Return a unique, hidden staging path to write to before calling `swap_in`."""
        return f"_drafts/{uuid.uuid4().hex}"

    def swap_in(self, staging_dir: str, name: str) -> None:
        """Replace the subdirectory `name` with `staging_dir`, which is created empty if missing.

        The previous contents move to the hidden `_replaced` directory, where a retention job may
        delete them.
        """
        self._system.mkdirs(self._locate(staging_dir))
        if self.exists(name):
            self.move(name, f"_replaced/{uuid.uuid4().hex}/{name}")
        self.move(staging_dir, name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        self._system.deleteOnExit(self._locate(name))
        return self.path(name)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        self._system.mkdirs(self._locate(dst).getParent())
        if self.exists(dst) or not self._system.rename(
            self._locate(src), self._locate(dst)
        ):
            raise OSError(f"could not move {self.path(src)} to {self.path(dst)}")

    def _locate(self, name: str):
        return self._system.makeQualified(self._path_class(self.path(name)))

    def _java_class(self, name: str):
        return getattr(self._gateway.jvm, name)
