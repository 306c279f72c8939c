"""Basic file operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class FileSystem:
    """Lists folders, and reads and writes individual files. A file appears at its final path only once complete."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        # Bypass local checksum files, which would go stale when another program replaces a report.
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            fs = fs.getRawFileSystem()
        return fs, hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """List the sorted names in a folder, excluding hidden and marker files. Return [] if the folder is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder created by this run. Missing paths are ignored."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def open(self, path: str) -> closing:
        """Open a file as a Java input stream, for use in a `with` block."""
        fs, hadoop_path = self._locate(path)
        return closing(fs.open(hadoop_path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with self.open(path) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def create(self, path: str, replace: bool = False) -> Iterator["OutputFile"]:
        """Write to a hidden temporary file and rename it to `path` if the block succeeds.

        Raises `FileExistsError` if `path` exists and `replace` is false.
        """
        folder, separator, name = path.rpartition("/")
        temp_path = f"{folder}{separator}_{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        try:
            with closing(fs.create(hadoop_path, False)) as stream:
                yield OutputFile(self, stream)
            self.rename(temp_path, path, replace)
        except Exception:
            self.remove(temp_path)
            raise

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Rename a file or folder. `target` must not exist unless `replace` is true."""
        (_, source_path), (fs, target_path) = self._locate(source), self._locate(target)
        if not fs.exists(target_path):
            if not (
                fs.mkdirs(target_path.getParent())
                and fs.rename(source_path, target_path)
            ):
                raise OSError(f"Could not rename {source} to {target}")
        elif replace:
            rename_enum = self._hadoop.fs.Options.Rename
            rename_options = self._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            self._hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf).rename(
                source_path, target_path, rename_options
            )
        else:
            raise FileExistsError(target)


class OutputFile:
    """A file open for writing."""

    def __init__(self, files: FileSystem, stream) -> None:
        self._files = files
        self._stream = stream

    def write(self, text: str) -> None:
        """Append UTF-8 encoded text."""
        self._stream.write(text.encode())

    def copy_from(self, path: str, skip_bytes: int = 0) -> int:
        """Append another file's contents without loading it into memory, and return the number of bytes copied."""
        with self._files.open(path) as source:
            source.readNBytes(skip_bytes)
            return source.transferTo(self._stream)
