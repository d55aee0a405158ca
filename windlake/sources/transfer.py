"""Copy, concatenate and checksum files on the executors, one task per file, streaming in blocks.

Spark's own readers and writers normalise line endings and cannot append, so I/O goes through Arrow's
file systems: local and network mounts, HDFS, S3, GCS and Azure.
"""

import hashlib
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from windlake.sources import filesystem

_BLOCK_BYTES = 4 << 20


def concatenate_files(
    spark: SparkSession, file_groups: Sequence[Sequence[str]], output_dir: str
) -> list[str]:
    """Concatenate each group of files into one new file in `output_dir` and return the new paths.

    Each task attempt writes to a unique file, so a retry cannot corrupt a completed one.
    """
    output_uri = filesystem.to_portable_uri(spark, output_dir)
    source_uris = [
        [filesystem.to_portable_uri(spark, path) for path in group]
        for group in file_groups
    ]

    def concatenate_group(index: int) -> str:
        name = uuid.uuid4().hex
        target_fs, target_path = FileSystem.from_uri(f"{output_uri}/{name}")
        with target_fs.open_output_stream(target_path, compression=None) as output:
            for source_fs, source_path in map(FileSystem.from_uri, source_uris[index]):
                with source_fs.open_input_stream(
                    source_path, compression=None
                ) as stream:
                    shutil.copyfileobj(stream, output, _BLOCK_BYTES)
        return name

    return [
        f"{output_dir}/{name}"
        for name in _run_on_executors(spark, len(file_groups), concatenate_group)
    ]


def compute_checksums(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the SHA-256 hex digest of each file."""
    uris = [filesystem.to_portable_uri(spark, path) for path in paths]

    def compute_checksum(index: int) -> str:
        file_system, path = FileSystem.from_uri(uris[index])
        with file_system.open_input_stream(path, compression=None) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    return _run_on_executors(spark, len(paths), compute_checksum)


def _run_on_executors(
    spark: SparkSession, count: int, task_fn: Callable[[int], str]
) -> list[str]:
    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"result": list(map(task_fn, batch["id"].to_pylist()))}
            )

    tasks_df = spark.range(count, numPartitions=max(count, 1))
    return [
        row.result
        for row in tasks_df.mapInArrow(run_partition, "result string").collect()
    ]
