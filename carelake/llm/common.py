"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from carelake.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under the shared folder and read back.

    Later steps then depend on files that every executor can read, not on
    recomputing `df`, and the planner knows the size of what it joins."""
    path = f"{run_folder(df.sparkSession, 'corpus')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(columns: Iterable[str], wanted: str) -> str:
    """`wanted`, with underscores put before it until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def text_blocks(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[int, pa.Array, list[str | None]]]:
    """Batches of keys and texts as blocks of about `chars` characters: a number that no
    other block of the table has, the keys and the texts.  A longer text is a block of its own."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        texts = batch.column(1).to_pylist()
        filled = np.cumsum([len(t or "") for t in texts]) // chars
        ends = [*(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)] if texts else []
        for start, end in zip([0, *ends], ends):
            yield block, batch.column(0).slice(start, end - start), texts[start:end]
            block += 1


class Memo(dict):
    """Results of a pure function of one short string, for texts whose words recur.

    Holds at most `limit` entries; a full memo starts again from empty, so a
    worker's memory stays bounded whatever the vocabulary.  Keys over 64
    characters are computed each time."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
