"""CSV files read by several tasks, and types inferred from all values.  All values are made up."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from wardline.plans.datasets import load_csv_inferred
from wardline.sources import files
from wardline.sources.csv_records import read_records


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of a few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(rows, end="\n"):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows(rows)
    return folder


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_several_tasks(spark, small_blocks, end):
    draw = random.Random(3)
    parts = ["plain", 'a "quoted" word', "two\nlines", "\n\n", '"', ",", "é\r\nx", " ", "x" * 900 + "\n" + "y" * 900]
    rows = [[str(i), draw.choice(parts), draw.choice(parts)] for i in range(400)]
    folder = write([["id", "one", "other"], *rows], end)
    assert spark.read.text(folder).rdd.getNumPartitions() > 20
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("one", T.StringType()), T.StructField("other", T.StringType())])
    found = files.read_csv_typed(spark, folder, schema).collect()
    assert sorted(map(tuple, found)) == [(int(i), a, b) for i, a, b in rows]
    assert read_records(spark, folder).where("header").collect()[0].record == "id,one,other"


@pytest.mark.parametrize("bad", [["x", "1"], ["1"], ["1", "2", "3"]])
def test_misfit_row_fails_the_load(spark, bad):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    folder = write([["a", "b"], ["1", "2"], bad])
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        files.read_csv_typed(spark, folder, schema).collect()


COLUMNS = {
    "whole": ("integer", ["1", "-5", "+7", "", "9223372036854775807"]), "phone": ("integer", ["+15550001111", "", "", "", ""]),
    "large": ("decimal", ["9223372036854775808", "1", "", "", ""]), "amount": ("decimal", ["1", "2.50", "-3.125", "", ""]),
    "point": ("text", ["1.", "2", "", "", ""]), "day": ("date", ["2024-02-29", "", "1999-12-31", "", ""]),
    "no day": ("text", ["2023-02-29", "2024-01-01", "", "", ""]), "time": ("text", ["10:00:00", "", "", "", ""]),
    "at": ("timestamp", ["2024-02-29T10:00:00", "2024-02-28T10:00:00.123456Z", "", "", ""]),
    "mixed": ("text", ["2024-02-29T10:00:00", "2024-02-29", "", "", ""]), "spaced": ("text", [" 1", "2", "", "", ""]),
    "empty": ("text", ["", "", "", "", ""]), "note": ("text", ["a\nb", "1", "", "", "\n"])}


def test_inferred_types(spark, small_blocks):
    rows = [[values[i] for _, values in COLUMNS.values()] for i in range(5)]
    found = load_csv_inferred(spark, {"made_up": write([list(COLUMNS), *rows])}).collect()
    assert {r.column_name: (r.inferred_type, r.filled_values) for r in found} == {
        name: (kind, sum(v != "" for v in values)) for name, (kind, values) in COLUMNS.items()}
    text = files.read_csv_text(spark, write([list(COLUMNS), *rows]))
    typed = files.as_inferred(text, files.infer_types(text))
    assert dict(typed.dtypes)["amount"] == "decimal(4,3)" and dict(typed.dtypes)["at"] == "timestamp_ntz"
    assert sorted(r.whole or 0 for r in typed.collect()) == [-5, 0, 1, 7, 9223372036854775807]
