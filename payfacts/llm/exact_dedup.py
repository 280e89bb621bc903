"""Exact deduplication of texts by Grace hashing.

Copies are first combined within each task, so a text that a third of all rows
repeat crosses the shuffle a few times per task and not once per row. The
combined rows are then partitioned by a hash of the text. Each partition goes
through an open-addressing table that compares whole texts; texts that do not
fit the table are partitioned again, by further bits of the hash, into spill
files of the task, and each file is treated the same way until it fits.

Defined results for odd input: a null text counts as an empty one. A null id
loses to any other id. Rows with equal text and equal id are told apart by
their other columns, and one of them stays. An empty table gives an empty one.
"""

from __future__ import annotations

import os
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfacts.llm.expressions import record

TABLE_BYTES = 64 << 20  # text held by one table
BATCH_BYTES = 8 << 20  # text in one Arrow batch that leaves a table
FAN_OUT_BITS = 4  # sixteen spill files a level


class ContentTable:
    """Open-addressing table (linear probing) from complete text to the row that stays."""

    def __init__(self, id_col: str, text_col: str, byte_limit: int):
        self.id_col, self.text_col, self.byte_limit = id_col, text_col, byte_limit
        self.slots = array("q", [-1]) * 1024
        self.hashes: list[int] = []
        self.rows: list[dict] = []
        self.copies: list[int] = []
        self.bytes = 0

    def slot_of(self, text_hash: int, text: str) -> int:
        """The slot that holds ``text``, or the empty slot where it belongs."""
        mask = len(self.slots) - 1
        slot = text_hash & mask
        while (entry := self.slots[slot]) >= 0:
            if self.hashes[entry] == text_hash and (self.rows[entry][self.text_col] or "") == text:
                break
            slot = (slot + 1) & mask
        return slot

    def add(self, batch: pa.RecordBatch) -> list[int]:
        """Take in the rows of ``batch``; returns the indices of those that no longer fit."""
        records = batch.column("record")
        texts = records.field(records.type.get_field_index(self.text_col)).to_pylist()
        ids = records.field(records.type.get_field_index(self.id_col)).to_pylist()
        left_over = []
        for i, (text_hash, copies) in enumerate(
            zip(batch.column("text_hash").to_pylist(), batch.column("copies").to_pylist(), strict=True)
        ):
            text = texts[i] or ""
            slot = self.slot_of(text_hash, text)
            entry = self.slots[slot]
            if entry >= 0:
                self.copies[entry] += copies
                if self._replaces(ids[i], records, i, self.rows[entry]):
                    self.rows[entry] = records[i].as_py()
            elif self.rows and self.bytes + len(text) > self.byte_limit:
                left_over.append(i)
            else:
                self.slots[slot] = len(self.rows)
                self.hashes.append(text_hash)
                self.rows.append(records[i].as_py())
                self.copies.append(copies)
                self.bytes += len(text) + 200
                if 2 * len(self.rows) > len(self.slots):
                    self._grow()
        return left_over

    def _replaces(self, new_id, records: pa.StructArray, i: int, row: dict) -> bool:
        old_id = row[self.id_col]
        if new_id == old_id:
            return repr(records[i].as_py()) > repr(row)
        return old_id is None or (new_id is not None and new_id > old_id)

    def _grow(self) -> None:
        self.slots = array("q", [-1]) * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for entry, text_hash in enumerate(self.hashes):
            slot = text_hash & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = entry

    def batches(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """One row for each distinct text, in batches of bounded size."""
        start, size = 0, 0
        for end, row in enumerate(self.rows, 1):
            size += len(row[self.text_col] or "")
            if size >= BATCH_BYTES or end == len(self.rows):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(self.rows[start:end], schema.field("record").type),
                        pa.array(self.hashes[start:end], pa.int64()),
                        pa.array(self.copies[start:end], pa.int64()),
                    ],
                    schema=schema,
                )
                start, size = end, 0


def combine_copies(batches: Iterable[pa.RecordBatch], new_table) -> Iterator[pa.RecordBatch]:
    """Merge equal texts within a bounded table; a full table is passed on and begun anew."""
    table, schema = new_table(), None
    for batch in batches:
        schema = batch.schema
        while left_over := table.add(batch):
            yield from table.batches(schema)
            table, batch = new_table(), batch.take(pa.array(left_over))
    if schema is not None:
        yield from table.batches(schema)


def merge_copies(batches: Iterable[pa.RecordBatch], new_table, level: int = 0) -> Iterator[pa.RecordBatch]:
    """Merge all equal texts of a partition, spilling what the table cannot hold."""
    table, schema, spilled = new_table(), None, {}
    with ExitStack() as stack:
        folder = None
        for batch in batches:
            schema = batch.schema
            if not (left_over := table.add(batch)):
                continue
            if folder is None:
                folder = stack.enter_context(tempfile.TemporaryDirectory(prefix="grace-", dir=_spill_root()))
            rest = batch.take(pa.array(left_over))
            shift = (60 - FAN_OUT_BITS * level) % 64
            buckets = [(h >> shift) & (2**FAN_OUT_BITS - 1) for h in rest.column("text_hash").to_pylist()]
            for bucket in sorted(set(buckets)):
                if bucket not in spilled:
                    path = os.path.join(folder, str(bucket))
                    spilled[bucket] = path, stack.enter_context(pa.ipc.new_stream(path, schema))
                spilled[bucket][1].write_batch(rest.filter(pa.array([b == bucket for b in buckets])))
        if schema is not None:
            yield from table.batches(schema)
        del table
        for path, writer in spilled.values():
            writer.close()
            with pa.OSFile(path) as file, pa.ipc.open_stream(file) as reader:
                yield from merge_copies(reader, new_table, level + 1)


def _spill_root() -> str | None:
    """The disk that Spark gives the executor for its own spill files."""
    return next((d for d in os.environ.get("SPARK_LOCAL_DIRS", "").split(",") if os.path.isdir(d)), None)


def distinct_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """``(record, text_hash, copies)``: for each distinct text the row with the largest id, as a struct."""
    keyed = docs.select(
        record(docs),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        F.lit(1).cast("long").alias("copies"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in keyed.schema])

    def new_table() -> ContentTable:
        return ContentTable(id_col, text_col, table_bytes)

    combined = keyed.mapInArrow(lambda batches: combine_copies(batches, new_table), schema)
    return combined.repartition("text_hash").mapInArrow(lambda batches: merge_copies(batches, new_table), schema)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of equal texts, the one with the largest id. All columns are kept."""
    return distinct_texts(docs, id_col, text_col).select("record.*")


def exact_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What becomes of each row: ``(id, keep_id, group_size, kept, text_sha256)``.

    Rows find their group by the SHA-256 of the text. That join has no
    aggregation above it, so Spark can split the partition of a huge group.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(F.col(id_col).alias("doc_id"), digest.alias("text_sha256"))
    groups = distinct_texts(docs.select(id_col, text_col), id_col, text_col).select(
        F.sha2(F.coalesce(F.col(f"record.{text_col}"), F.lit("")), 256).alias("text_sha256"),
        F.col(f"record.{id_col}").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
