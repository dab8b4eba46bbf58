"""Delivering rows through the caller's own code, to a destination that has no connector."""

import io
import json
import uuid
from collections.abc import Iterator
from typing import Protocol

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gaugeflow.operators.python_rows import map_rows


class RowWriter(Protocol):
    """Every task works with its own copy of the writer."""

    def open(self, task: str) -> None:
        """Called once per task. A task that is run again has the same name and the same rows."""

    def write(self, row: tuple) -> None:
        """Called for each row, as a named tuple."""

    def close(self, error: BaseException | None) -> None:
        """Called once after `open` has succeeded, with the error if the task has failed."""


def write_rows(rows: DataFrame, writer: RowWriter, name: str = "part") -> None:
    """Hand every row to `writer`, without a shuffle. Tasks are named `<name>-<partition>`."""

    def run_task(task_rows: Iterator[tuple]) -> list[tuple]:
        writer.open(f"{name}-{TaskContext.get().partitionId()}")
        try:
            for row in task_rows:
                writer.write(row)
        except BaseException as error:
            writer.close(error)
            raise
        writer.close(None)
        return []

    map_rows(rows, run_task, "nothing int").write.format("noop").mode("append").save()


class JsonLinesWriter:
    """Stores each task's rows in `<folder_uri>/<task>.json`, one JSON object per line.

    The file gets its name only when it is complete, so a task that is run again adds nothing.
    """

    def __init__(self, folder_uri: str):
        # Hadoop and Arrow have different schemes for S3.
        self.folder_uri = folder_uri.replace("s3a://", "s3://", 1)

    def open(self, task: str) -> None:
        self._files, folder = fs.FileSystem.from_uri(self.folder_uri)
        self._files.create_dir(folder)
        self._draft, self._final = (
            f"{folder}/_draft-{uuid.uuid4().hex}",
            f"{folder}/{task}.json",
        )
        self._out = io.TextIOWrapper(
            self._files.open_output_stream(self._draft), encoding="utf-8"
        )
        self._encode = json.JSONEncoder(default=str).encode

    def write(self, row: tuple) -> None:
        self._out.write(self._encode(row._asdict()) + "\n")

    def close(self, error: BaseException | None) -> None:
        self._out.close()
        if (
            error is None
            and self._files.get_file_info(self._final).type == fs.FileType.NotFound
        ):
            self._files.move(self._draft, self._final)
        else:
            self._files.delete_file(self._draft)
