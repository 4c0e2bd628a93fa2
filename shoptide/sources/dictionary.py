"""The code dictionary and other lookup tables.

In production the dictionary lives in the operational database; it is read
once per job (it is a few dozen rows) either from an exported table or over
JDBC.  Column names can be turned from snake case into camel case for
callers that bind rows to camel-case fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("dic_code", "dic_name", "parent_code", "create_time", "operate_time")


def jdbc_source(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
                partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                partitions: int | None = None, camel_case: bool = False) -> DataFrame:
    """Read a table or ``(SELECT ...) alias`` over JDBC, optionally split into
    ``partitions`` range reads on a numeric column."""
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                             upperBound=upper, numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table_or_query, properties=props)
    return df.toDF(*[camel(c) for c in df.columns]) if camel_case else df
