"""Micro-batch context: loads the previous batch's state and saves state for the next.

Spark's watermark advances only between micro-batches. Jobs that need a per-row watermark run the
batch operators on each micro-batch and persist pending state as Parquet tables in their
`checkpoint`. Non-expiring state is kept in Spark's state store instead; see `keyed_state`.

A retried micro-batch reads the same input and state, and each of its writes is committed at most
once, so a crash at any point neither loses nor duplicates rows.
"""

import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.functions.folds import Folds
from gaugeflow.operators.scan import totals
from gaugeflow.session import run_concurrently
from gaugeflow.sinks.tables import SeenKeysTable, append_batch
from gaugeflow.streaming.checkpoint import Checkpoint

log = logging.getLogger(__name__)

REJECTED = "rejected"
_ORDER = "order"


class MicroBatch:
    """Context passed to a job's step. Writes are queued and run concurrently when the step returns.

    `id` starts at 0. `name` is unique across checkpoints, for sinks shared by several jobs.
    `final` is true for the last micro-batch of a feed that has ended. `row_count` is the number of
    input rows, available after `take_in`.
    """

    def __init__(self, checkpoint: Checkpoint, spark: SparkSession, batch_id: int):
        self.spark = spark
        self.id = batch_id
        self.final = batch_id == checkpoint.final_id
        self.owner = checkpoint.owner
        self.name = f"{checkpoint.owner}-{batch_id}"
        self.row_count: int | None = None
        self._checkpoint = checkpoint
        self._before = {"marks": {}, "schemas": {}}
        self._after = {"marks": {}, "schemas": {}}
        self._writes: list[Callable[[], None]] = []
        self._cached: list[DataFrame] = []

    def run(
        self, step: Callable[[DataFrame, "MicroBatch"], None], rows: DataFrame
    ) -> None:
        """Apply `step` to the rows and commit its writes, unless the batch is already committed."""
        if self._checkpoint.is_done(self.id):
            return
        # Read after the check above: a committed batch may have deleted the previous commit record.
        if self.id > 0:
            self._before = json.loads(self._checkpoint.done.read_text(str(self.id - 1)))
            self._after["marks"].update(self._before["marks"])
        start_time = time.monotonic()
        try:
            step(rows, self)
            self._commit()
        finally:
            for cached in reversed(self._cached):
                cached.unpersist()
        elapsed_s = time.monotonic() - start_time
        log.info(
            "micro-batch %d took %.1f s; marks: %s",
            self.id,
            elapsed_s,
            self._after["marks"],
        )

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the micro-batch ends."""
        self._cached.append(rows.persist())
        return rows

    def take_in(
        self, rows: DataFrame, order: str | None = None, **marks: Column
    ) -> DataFrame:
        """Cache the input, then count it, update high-water `marks` and check `order` in one pass.

        Values in the integer column `order` must exceed those of all previous micro-batches. Rows
        with a non-null `reason` increment the `REJECTED` mark.
        """
        rows = self.cache(rows)
        is_invalid = F.isnotnull("reason") if "reason" in rows.columns else F.lit(False)
        metrics = [F.count("*"), F.count_if(is_invalid)]
        if order is not None:
            metrics = [*metrics, F.count(order), F.min(order)]
            marks = marks | {_ORDER: order}
        self.row_count, n_invalid, *order_stats = self._aggregate(rows, metrics, marks)
        self._after["marks"][REJECTED] = (
            self._before["marks"].get(REJECTED, 0) + n_invalid
        )
        if n_invalid:
            log.warning("micro-batch %d sets %d invalid rows aside", self.id, n_invalid)
        if order is not None and self.row_count:
            (n_non_null, batch_min), prior_max = order_stats, self._before["marks"].get(
                _ORDER
            )
            if n_non_null < self.row_count:
                raise ValueError(
                    f"{order} defines the order of the rows and must not be null"
                )
            if prior_max is not None and batch_min <= prior_max:
                raise ValueError(
                    f"rows must land in order, but {order} {batch_min} follows {prior_max}"
                )
        return rows

    def raise_marks(self, rows: DataFrame, **marks: Column | str) -> int:
        """Update each named high-water mark from its integer column and return the row count."""
        (row_count,) = self._aggregate(rows, [F.count("*")], marks)
        return row_count

    def reached(self, name: str) -> int | None:
        """Return the current value of a high-water mark."""
        return self._after["marks"].get(name)

    def mark_before(self, name: str) -> Column:
        """Return the previous micro-batch's high-water mark as a literal column; null if unset."""
        return F.lit(self._before["marks"].get(name)).cast("bigint")

    def mark(self, name: str) -> Column:
        """Return the current high-water mark as a literal column; null if unset."""
        return F.lit(self.reached(name)).cast("bigint")

    def carried(self, name: str) -> DataFrame | None:
        """Load the state the previous micro-batch saved with `carry`, or None if there is none."""
        schema = self._before["schemas"].get(name)
        if schema is None:
            return None
        path = self._checkpoint.carried(name) / str(self.id - 1)
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(path)

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save `rows` as state for the next micro-batch. State not saved again is dropped."""
        if not self.final:
            self._after["schemas"][name] = rows.schema.jsonValue()
            state_dir = self._checkpoint.carried(name)
            self.write(lambda: state_dir.publish(str(self.id), rows.write.parquet))

    def hold_until(self, name: str, rows: DataFrame, is_ready: Column) -> DataFrame:
        """Return rows matching `is_ready` and buffer the rest. The final batch flushes all rows."""
        if self.final:
            return rows
        rows = self.cache(rows)
        is_ready = F.coalesce(is_ready, F.lit(False))
        self.carry(name, rows.filter(~is_ready))
        return rows.filter(is_ready)

    def record(self, seen_keys: SeenKeysTable, rows: DataFrame) -> None:
        """Add the keys of `rows` to a seen-keys table in the checkpoint."""
        if not self.final:
            self.write(
                partial(seen_keys.add, rows, self._history_path(seen_keys), self.id)
            )

    def unrecorded(self, seen_keys: SeenKeysTable, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys no previous micro-batch has passed to `record`."""
        return seen_keys.missing(rows, self._history_path(seen_keys), self.id)

    def append(self, path: str | None, rows: DataFrame) -> None:
        """Append rows to an output table. Skip the write if `path` is None."""
        if path is not None:
            self._write_output(path, partial(append_batch, rows, path, self.id))

    def upsert(self, path: str, keys: Sequence[str], changes: DataFrame) -> None:
        """Insert or replace rows in an output `KeyedTable`."""
        table = self._checkpoint.table(path, keys)
        self._write_output(path, partial(table.upsert, changes, self.id))

    def current(
        self, path: str, keys: Sequence[str], rows: DataFrame
    ) -> DataFrame | None:
        """Look up the keys of `rows` in an output `KeyedTable`, as of the previous micro-batch."""
        return self._checkpoint.table(path, keys).lookup(
            rows.select(*keys), before=self.id
        )

    def fold_into(
        self,
        path: str,
        keys: Sequence[str],
        rows: DataFrame,
        folds: Folds,
        order: Sequence[str] = (),
    ) -> None:
        """Merge rows into the aggregates in an output `KeyedTable` and upsert the affected keys."""
        self.upsert(
            path, keys, totals(rows, keys, order, folds, self.current(path, keys, rows))
        )

    def write(self, action: Callable[[], None]) -> None:
        """Queue a custom write. It must be idempotent."""
        self._writes.append(action)

    def _write_output(self, path: str, action: Callable[[], None]) -> None:
        def claim_and_write() -> None:
            self._checkpoint.claim(path)
            action()

        self.write(claim_and_write)

    def _commit(self) -> None:
        run_concurrently(self.spark, self._writes)
        self._checkpoint.done.publish_text(str(self.id), json.dumps(self._after))
        self._checkpoint.done.discard(str(self.id - 1))
        for name in self._before["schemas"]:
            self._checkpoint.carried(name).discard(str(self.id - 1))

    def _aggregate(
        self, rows: DataFrame, metrics: Sequence[Column], marks: dict
    ) -> tuple:
        result = rows.agg(*metrics, *map(F.max, marks.values())).first()
        current_marks = self._after["marks"]
        for name, value in zip(marks, result[len(metrics) :]):
            if value is not None:
                current_marks[name] = max(value, current_marks.get(name, value))
        return result[: len(metrics)]

    def _history_path(self, seen_keys: SeenKeysTable) -> str:
        return self._checkpoint.root / f"history/{seen_keys.name}"
