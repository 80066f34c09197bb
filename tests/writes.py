"""Test helper that records the files a job writes, including intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter


class WrittenFile(NamedTuple):
    rows: int
    size: int
    columns: list[str]


@contextmanager
def written_files() -> Iterator[list[WrittenFile]]:
    """Record metadata for each non-inbox Parquet file written in this context, before the job can delete it."""
    original_write = DataFrameWriter.parquet
    files = []

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        if "/inbox/" not in path:
            for file in Path(path.removeprefix("file:")).rglob("*.parquet"):
                metadata = pq.read_metadata(file)
                files.append(
                    WrittenFile(
                        metadata.num_rows, file.stat().st_size, metadata.schema.names
                    )
                )

    with mock.patch.object(DataFrameWriter, "parquet", write_and_record):
        yield files
