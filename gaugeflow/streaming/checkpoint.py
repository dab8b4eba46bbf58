"""Checkpoint directory management for micro-batch jobs.

progress/          Spark's streaming checkpoint: source offsets and state store
carried/<name>/    open or pending rows, replaced by every micro-batch
history/<name>/    deduplication history of emitted results, partitioned by period
done/<batch>       commit marker, written last by each micro-batch; holds its high-water marks
final              ID of the final batch, written once the feed has ended
settings.json      settings that the state depends on
_owner             random owner ID, also written to the job's outputs
_draft-<random>/   stateful query output, staged while a micro-batch runs
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sinks.tables import KeyedTable
from gaugeflow.storage import Folder

PROGRESS = "progress"
_FINAL = "final"
_OWNER = "_owner"
_SETTINGS_FILE = "settings.json"


def save_or_validate_settings(
    spark: SparkSession, path: str, settings: Mapping
) -> None:
    """Save settings on a job's first run, and raise `ValueError` if they differ on a later run."""
    folder = Folder(spark, path)
    settings_json = json.dumps(settings, sort_keys=True)
    folder.publish_text(_SETTINGS_FILE, settings_json)
    if (saved_json := folder.read_text(_SETTINGS_FILE)) != settings_json:
        raise ValueError(
            f"the state in {path} was built with {saved_json}, not with {settings_json}"
        )


class Checkpoint:
    """Per-run handle to a checkpoint directory. Tracks what the run writes for later cleanup."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self.done = Folder(spark, self.root / "done")
        self.final_id = (
            int(self.root.read_text(_FINAL)) if _FINAL in self.root else None
        )
        self.root.publish_text(_OWNER, uuid.uuid4().hex)
        self.owner = self.root.read_text(_OWNER)
        self._claimed: set[str] = set()
        self._carried: dict[str, Folder] = {}
        self._tables: dict[str, KeyedTable] = {}

    def carried(self, name: str) -> Folder:
        if name not in self._carried:
            self._carried[name] = Folder(self.root.spark, self.root / f"carried/{name}")
        return self._carried[name]

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize `df` as a temporary Parquet table that is deleted when the context exits."""
        staging_dir = self.root.draft(lambda path: df.write.parquet(f"{path}/rows"))
        try:
            yield df.sparkSession.read.schema(df.schema).parquet(
                self.root / f"{staging_dir}/rows"
            )
        finally:
            self.root.discard(staging_dir)

    def table(self, path: str, keys: Sequence[str]) -> KeyedTable:
        if path not in self._tables:
            time_key = "window_start" if "window_start" in keys else None
            self._tables[path] = KeyedTable(self.root.spark, path, keys, time_key)
        return self._tables[path]

    def is_done(self, batch_id: int) -> bool:
        return str(batch_id) in self.done

    def next_id(self) -> int:
        return max(map(int, self.done.names()), default=-1) + 1

    def make_next_batch_final(self) -> None:
        if self.final_id is None:
            self.final_id = self.next_id()
            self.root.publish_text(_FINAL, str(self.final_id))

    def takes_input(self, batch_id: int) -> bool:
        return self.final_id is None or batch_id < self.final_id

    def claim(self, path: str) -> None:
        """Register this checkpoint as the owner of an output, which tracks writes by batch ID.

        A second checkpoint would restart at batch 0, and its writes would be mistaken for replays.
        """
        if path in self._claimed:
            return
        output_dir = Folder(self.root.spark, path)
        output_dir.publish_text(_OWNER, self.owner)
        if output_dir.read_text(_OWNER) != self.owner:
            raise ValueError(
                f"{path} was written under another checkpoint; choose a new folder"
            )
        self._claimed.add(path)
