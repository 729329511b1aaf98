"""Snapshot files: one UTF-8 JSON array of snapshot records per collector run.

Tasks get whole runs in order and write each run's file under its final name
as its records pass by.  No run's records are ever gathered in memory, and the
driver does nothing per file.
"""

from __future__ import annotations

import os
import sys
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.json_codec import encode_message
from offerline.schemas import SNAPSHOT_FIELDS, SNAPSHOT_RECORD

MANIFEST = "run_id long, file_name string, records long"


def snapshot_file_name(started_at) -> "F.Column":
    """'all_deals_<yyyyMMdd_HHmmss>.json' from a run's UTC start time."""
    return F.concat(F.lit("all_deals_"), F.date_format(started_at, "yyyyMMdd_HHmmss"), F.lit(".json"))


class _RunFile:
    """The file of one run while its records arrive; it gets its name when it is complete."""

    def __init__(self, target: str, run_id: int, name: str):
        self.system, root = fs.FileSystem.from_uri(target) if ":/" in target else (fs.LocalFileSystem(), target)
        folder = f"{root.rstrip('/')}/run_id={run_id}"
        self.system.create_dir(folder)
        self.run_id, self.name, self.records = run_id, name, 0
        self.path, self.partial = f"{folder}/{name}", f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.out = self.system.open_output_stream(self.partial)

    def add(self, records: list[str]) -> None:
        self.out.write(((",\n" if self.records else "[") + ",\n".join(records)).encode())
        self.records += len(records)

    def close(self) -> tuple:
        self.out.write(b"]\n")
        self.out.close()
        try:
            self.system.move(self.partial, self.path)
        except OSError:  # some stores don't replace the file that an earlier attempt of the task has completed
            if self.system.get_file_info(self.path).type == fs.FileType.NotFound:
                raise
            self.system.delete_file(self.partial)
        return self.run_id, self.name, self.records


def _write_runs(target: str):
    """A pass over records in order of their runs that writes the files and gives their manifest."""

    def manifest(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(("run_id", "file_name", "records"), r)) for r in rows],
            schema=pa.schema([("run_id", pa.int64()), ("file_name", pa.string()), ("records", pa.int64())]),
        )

    def run(batches):
        current = None
        for batch in batches:
            ids, names, records = (batch.column(i).to_pylist() for i in range(3))
            done, start = [], 0
            for i in range(1, len(ids) + 1):
                if i < len(ids) and ids[i] == ids[start]:
                    continue
                if current is None or current.run_id != ids[start]:
                    if current is not None:
                        done.append(current.close())
                    current = _RunFile(target, ids[start], names[start])
                current.add(records[start:i])
                start = i
            yield manifest(done)
        if current is not None:
            yield manifest([current.close()])

    return run


def write_snapshot_files(records: DataFrame, target: str) -> DataFrame:
    """Write one JSON array file per run; return the manifest (run_id, file_name, records).

    ``records`` carries the ten snapshot fields plus ``run_id``,
    ``offer_seq`` (file order) and ``run_started_at``.  Runs without records
    write nothing, and records that belong to no run go to no file.  The
    manifest is stored beside the files, which refuses a folder already in
    use, and is returned as read back.
    """
    spark = records.sparkSession
    record = encode_message(*[F.col(c) for c in SNAPSHOT_FIELDS])
    rows = records.filter(F.col("run_id").isNotNull()).select(
        "run_id", snapshot_file_name(F.col("run_started_at")).alias("file_name"), record.alias("record"), "offer_seq"
    )
    in_order = rows.repartition("run_id").sortWithinPartitions("run_id", "offer_seq").drop("offer_seq")
    manifest_path = os.path.join(target, "_manifest")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of this package
    in_order.mapInArrow(_write_runs(target), MANIFEST).write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Load snapshot JSON array files; the discount is read as text."""
    return spark.read.schema(SNAPSHOT_RECORD).option("multiLine", "true").json(path)
