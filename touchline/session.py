"""Session settings and the shared folder that holds intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.filesystem import working_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Most of a log's bytes are random ids in hexadecimal, which Spark's default codec cannot shorten.
HIGH_COMPRESSION_CODEC = "zstd"

Item = TypeVar("Item")
Result = TypeVar("Result")

_default_folder: ContextVar[str | None] = ContextVar("default_folder", default=None)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply SQL settings for the length of a block. A value of None leaves a setting alone."""
    earlier = {
        name: spark.conf.get(name, None)
        for name, value in settings.items()
        if value is not None
    }
    try:
        for name in earlier:
            spark.conf.set(name, str(settings[name]))
        yield
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="touchline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """A new folder in the shared folder, for tables that nothing reads once the block has ended."""
    return working_folder(spark, shared_folder(spark), label)


def materialize(
    rows: DataFrame, folder: str | None = None, codec: str | None = None
) -> DataFrame:
    """Compute ``rows`` once, into a Parquet table that outlives any executor.

    Later steps read only the columns they need and are planned with the table's real size.
    The table goes below ``folder``; by default that of :func:`tables_below`, or else the shared folder.
    """
    spark = rows.sparkSession
    folder = folder or _default_folder.get()
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_shared_path(spark, "step")
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_sorted(
    rows: DataFrame, order: Sequence[str], folder: str | None = None
) -> DataFrame:
    """:func:`materialize` with each file in ``order``. A run of equal ids is small, on disk and in later shuffles."""
    return materialize(
        rows.sortWithinPartitions(*order), folder, HIGH_COMPRESSION_CODEC
    )


@contextmanager
def tables_below(folder: str) -> Iterator[None]:
    """Make ``folder`` the default of :func:`materialize` for the length of a block."""
    earlier = _default_folder.set(folder)
    try:
        yield
    finally:
        _default_folder.reset(earlier)


def stores_only_its_result(
    function: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a function of DataFrames or of a session: its result is stored and its working tables are removed."""

    @wraps(function)
    def tidy(*args, **kwargs) -> DataFrame:
        source = next(
            value
            for value in (*args, *kwargs.values())
            if isinstance(value, DataFrame | SparkSession)
        )
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        with scratch_folder(spark, function.__name__) as folder:
            with tables_below(folder):
                result = function(*args, **kwargs)
            return materialize(result)

    return tidy


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows that the optimizer knows to be empty, and so drops from joins and unions."""
    return spark.range(1).select().to(StructType.fromDDL(schema)).limit(0)


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent actions at the same time, so that the tail of one leaves no executor idle."""
    with ThreadPoolExecutor() as pool:
        started = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    return [future.result() for future in started]


def register_pickle_by_value(module_name: str) -> None:
    """Ship a module's functions inside the tasks that call them, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
