"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from podium.workspace import shared_root

# The tables stored within each open block of temporary tables, innermost last.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one table of one run, below the checkpoint folder."""
    shared_root(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write a table once and read it from there, so that later steps neither
    compute it again nor depend on executors that may be lost. A ``lasting``
    table outlives the innermost block of temporary tables."""
    spark = frame.sparkSession
    path = new_folder(spark, name)
    for block in _blocks.get()[: -1 if lasting else None][-1:]:
        block.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored in this block when it ends; a frame that reads
    them must not be used after that."""
    paths: list[str] = []
    opened = _blocks.set((*_blocks.get(), paths))
    try:
        yield
    finally:
        _blocks.reset(opened)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
