"""File utilities for any Hadoop-compatible file system."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI on local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def absolute(self) -> str:
        """Return the fully qualified URI, as required by a catalog."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def modification_times(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in epoch seconds."""
        return {
            e.getPath().getName(): e.getModificationTime() / 1000
            for e in self._entries()
        }

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def read_json(self) -> dict:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Write JSON to a temporary file and rename it, so readers never see a partial write."""
        temp_file = Location(self.spark, self.uri + ".draft")
        fs, path = temp_file.hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def touch(self) -> None:
        """Write an empty file."""
        fs, path = self.hadoop()
        fs.create(path, True).close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raises ``OSError`` rather than overwriting ``target``."""
        fs, path = self.hadoop()
        if target.exists() or not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"Can't move {self} to {target}")

    def _entries(self) -> list[Any]:
        fs, path = self.hadoop()
        return list(fs.listStatus(path)) if fs.exists(path) else []


@dataclass(frozen=True)
class Journal:
    """A directory of numbered JSON records. It is append-only, so a crash can't corrupt one."""

    folder: Location

    def __len__(self) -> int:
        """Count records by binary search, since a running stream appends them indefinitely."""
        upper_bound = 1
        while self._file(upper_bound - 1).exists():
            upper_bound *= 2
        indices = range(upper_bound - 1)
        return bisect_left(
            indices, True, upper_bound // 2, key=lambda n: not self._file(n).exists()
        )

    def __getitem__(self, number: int) -> dict:
        return self._file(number).read_json()

    def append(self, **record: Any) -> None:
        self._file(len(self)).write_json(record)

    def records(self) -> list[dict]:
        return [self[number] for number in range(len(self))]

    def latest(self) -> dict | None:
        count = len(self)
        return self[count - 1] if count else None

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:08d}.json"
