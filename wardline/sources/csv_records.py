"""Records of CSV files, found in parallel also within one large file.

A line break may stand inside a quoted field, so a task that starts in the middle of
a file cannot tell where a record begins.  But quotes come in pairs: a line begins
a record if the number of quotes before it in the file is even.  A first pass counts the
quotes of each block of a file; the second joins lines to records, knowing
which blocks begin inside a quoted field.  Records that cross blocks are put together last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import materialize

BLOCK = ["file", "block"]
PIECE = "file string, block long, at int, opens boolean, record string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records with ``at`` 0 for a file's first and 1 for others; pieces of records that cross blocks have 2 and 3.

    ``opens`` tells of a piece whether it begins a record.
    """
    block, inside, kept, first = None, False, [], False

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                          names=["file", "block", "at", "opens", "record"])

    def close_block() -> list[tuple]:
        return [(*block, 3, begun, "\n".join(kept))] if block and kept else []

    begun = True
    for batch in batches:
        rows = []
        odd = np.asarray(pc.bit_wise_and(pc.count_substring(batch.column(2), '"'), 1)).astype(bool)
        files, starts, begins_inside = batch.column(0), batch.column(1).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
        lines = batch.column(2).to_pylist()
        codes = files.dictionary_encode().indices.to_numpy()
        changes = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        for low, high in zip([0, *changes], [*changes, len(lines)]):
            here = (files[int(low)].as_py(), int(starts[low])) if high > low else block
            if here != block:
                rows += close_block()
                block, inside, kept = here, bool(begins_inside[low]), []
                begun, first = not inside, here[1] == 0
            for line, turns in zip(lines[low:high], odd[low:high]):
                kept.append(line)
                inside ^= bool(turns)
                if not inside:
                    rows.append((*here, 2 if not begun else 0 if first else 1, begun, "\n".join(kept)))
                    kept, begun, first = [], True, False
        yield batch_of(rows)
    yield batch_of(close_block())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, header, record) for every record of the CSV files at ``path``; ``header`` marks the first of each file.

    Fields are quoted with double quotes, doubled inside.  Records are text without
    their line end (a line feed, or a carriage return and one); empty lines are left out.
    """
    lines = _lines(spark, path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    so_far = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = materialize(lines.groupBy(*BLOCK).agg(F.sum(quotes).alias("quotes"))
                         .withColumn("open_after", F.sum("quotes").over(so_far) % 2 == 1)
                         .withColumn("inside", F.col("open_after") != (F.col("quotes") % 2 == 1)))
    # At most one row for every block of a file.
    marked = lines.join(F.broadcast(blocks.where("inside").select(*BLOCK, "inside")), BLOCK, "left").fillna(False, "inside")
    found = marked.select(*BLOCK, "value", "inside").mapInArrow(_join_lines, PIECE)
    whole = found.where("at < 2").select("file", (F.col("at") == 0).alias("header"), "record")
    if not blocks.where("open_after").isEmpty():
        numbered = found.where("at > 1").withColumn("record_no", F.sum(F.col("opens").cast("int")).over(
            Window.partitionBy("file").orderBy("block", "at")))
        pieces = F.transform(F.sort_array(F.collect_list(F.struct("block", "at", "record"))), lambda piece: piece["record"])
        whole = whole.unionByName(numbered.groupBy("file", "record_no").agg(F.array_join(pieces, "\n").alias("record"))
                                  .select("file", F.lit(False).alias("header"), "record"))
    return whole.withColumn("record", F.regexp_replace("record", "\r\\z", "")).where("record <> ''")
