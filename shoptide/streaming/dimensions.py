"""Dimension tables maintained from the change stream.

Each micro-batch reads the routing config afresh (a handful of rows), routes
the batch's changes by the rule in force at each change's time, and merges
the resulting cells into the previous state: per sink table, key and column
the write with the greatest ``(ts, source, offset)`` wins, and only columns
present in a change are written.  A batch writes its own cells only; now and then
they are merged into a snapshot.  Replaying a batch gives the same tables.  ``dimension(sink)`` returns a sink table as a wide table whose
columns are every column the sink has ever received — a rule that gains a
column extends its table — and a rule with no data yet still has an empty
table with its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.dimensions import current_rules, dimension_table, routed_cells
from shoptide.sources import changes as chg
from shoptide.streaming.ingest import unseen_messages
from shoptide.streaming.state import StateTable
from shoptide.streaming.store import ForeachBatchJob

CELL_SCHEMA = "sink_table string, pk string, column_name string, value string, ts timestamp, source_rank int, msg_offset bigint"


def latest_cells(cells: DataFrame) -> DataFrame:
    """The last write to each cell."""
    last = F.max_by(F.struct("value", "ts", "source_rank", "msg_offset"), F.struct("ts", "source_rank", "msg_offset"))
    return cells.groupBy("sink_table", "pk", "column_name").agg(last.alias("w")).select(
        "sink_table", "pk", "column_name", "w.value", "w.ts", "w.source_rank", "w.msg_offset")


class DimensionSyncStream(ForeachBatchJob):
    def __init__(self, spark: SparkSession, root: str, rules_path: str, source: str = chg.CHANGES):
        super().__init__(spark, root)
        self.rules_path = rules_path
        self.source = source
        self.state = StateTable(spark, self.store.path("state"), CELL_SCHEMA, latest_cells)

    def _rules(self) -> DataFrame:
        return self.spark.read.parquet(self.rules_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch; rows may carry ``source`` ('snapshot' or
        'changes') when the bootstrap and the change topic share a stream."""
        st = self.store
        if "source" in batch.columns:
            parts = [
                chg.parse_changes(unseen_messages(st, batch.where(F.col("source") == src).drop("source"), batch_id,
                                          f"seen_{src}"), src)
                for src in (chg.SNAPSHOT, chg.CHANGES)
            ]
            parsed = parts[0].unionByName(parts[1])
        else:
            parsed = chg.parse_changes(unseen_messages(st, batch, batch_id), self.source)
        cells = routed_cells(chg.usable(parsed), self._rules())
        self.state.write(latest_cells(cells), batch_id)
        st.write("batches", self.spark.createDataFrame([(batch_id,)], "id int"), batch_id)

    def cells(self) -> DataFrame:
        """Final value per sink table, key and column."""
        last = self.store.last_batch("batches")
        return self.state.read(0 if last is None else last + 1).select("sink_table", "pk", "column_name", "value")

    def dimension(self, sink_table: str) -> DataFrame:
        """A sink table as a wide table (``pk`` plus every column it received,
        or the rule's columns when it has no rows yet)."""
        cells = self.cells().where(F.col("sink_table") == sink_table)
        seen = [r[0] for r in cells.select("column_name").distinct().orderBy("column_name").collect()]
        rule = current_rules(self._rules()).where(F.col("sink_table") == sink_table).select("sink_columns").first()
        columns = list(rule[0]) if rule else []
        columns += [c for c in seen if c not in columns]
        return dimension_table(cells, sink_table, columns)
