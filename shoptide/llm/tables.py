"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.session import scratch_path

#: Texts are handled in slices of about so many characters, which bounds a task's memory.
SLICE_CHARS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: later steps survive a lost executor without repeating
    the work, and a table used twice is computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each holds few texts when texts are long."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy()
        total = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(total, total[start] + SLICE_CHARS, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def hashed_sample(rows: DataFrame, n: int, *columns: str) -> DataFrame:
    """At most ``n`` distinct rows of ``columns``, always the same ones: those with the smallest hashes.

    A threshold on the hash leaves about ``2 * n`` rows before they are sorted, so what
    tasks send to the driver doesn't grow with the table.
    """
    code = F.xxhash64(*columns)
    different = rows.select(F.approx_count_distinct(code)).first()[0]
    if different > 2 * n:
        rows = rows.filter(code < int((2 * n / different - 0.5) * 2**64))
    return rows.select(*columns).distinct().orderBy(code, *columns).limit(n)
