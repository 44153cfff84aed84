"""Whole-dataset jobs: export, typed load, reset, layout and generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators.documents import registry_documents
from wardline.operators.listings import patient_history
from wardline.session import materialize, run_dir
from wardline.sources import files
from wardline.sources.csv_records import read_records
from wardline.sources.generate import generate_dataset as _generate
from wardline.sources.store import write_table
from wardline.sources.tables import load_dataset, load_table


def _counts(spark: SparkSession, paths: dict, reader, name_col: str, count_col: str) -> DataFrame:
    parts = [reader(path).agg(F.count(F.lit(1)).cast("long").alias(count_col))
             .select(F.lit(name).alias(name_col), count_col) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def export_dataset_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every registry table as header CSV; count the data records written per table."""
    folder = run_dir(spark, "export_dataset_csv")
    paths = {}
    for name, df in load_dataset(spark, root).items():
        paths[name] = f"{folder}/{name}"
        files.write_csv(df, paths[name])
    return _counts(spark, paths, lambda p: spark.read.option("header", "true")
                   .option("multiLine", "true").option("escape", '"').csv(p), "table_name", "rows_written")


def export_results_json(spark: SparkSession, root: str) -> DataFrame:
    """Write patient histories as JSON lines (NULL fields kept); return (patient_id, json)."""
    ds = load_dataset(spark, root, ["patients", "appointments", "doctors"])
    lines = files.to_json_lines(patient_history(ds["patients"], ds["appointments"], ds["doctors"]),
                                "patient_id")
    folder = run_dir(spark, "export_results_json")
    lines.select("json").write.text(f"{folder}/patient_history")
    path = write_table(lines, folder, "index", "patient_id")
    return spark.read.parquet(path)


def write_dataset(ds: dict, folder: str) -> dict:
    """Write tables laid out for date and key lookups.

    Dated tables (appointments, prescriptions, billing) are split into one
    folder per month of their date; every table's rows are sorted within
    files by key, so Parquet min/max statistics prune key lookups.
    """
    paths = {}
    for name, df in ds.items():
        path = f"{folder}/{name}"
        key = schemas.KEY.get(name)
        date_col = schemas.DATE_COLUMN.get(name)
        if date_col:
            month = F.date_format(F.col(date_col), "yyyy-MM")
            (df.withColumn("month", month).hint("rebalance", "month").sortWithinPartitions("month", key)
             .write.partitionBy("month").parquet(path))
        else:
            df.sortWithinPartitions(key).write.parquet(path)
        paths[name] = path
    return paths


def read_dataset_layout(spark: SparkSession, paths: dict) -> dict:
    """Read tables written by ``write_dataset`` back in their table schema."""
    return {name: spark.read.parquet(path).select(*[f.name for f in schemas.REGISTRY[name].fields])
            for name, path in paths.items()}


def typed_csv_load(spark: SparkSession, csv_paths: dict, sources: dict | None = None) -> DataFrame:
    """Load header CSV files into the registry schemas by position and write them laid out.

    ``csv_paths`` maps table names to CSV folders (timestamps with six
    fraction digits).  A misfit row fails its table's load.  Returns per
    table: CSV data records, rows read back from the written storage, and
    whether those rows equal ``sources[name]`` (the tables the files were
    made from; the loaded rows when not given) as a multiset, an empty
    string and NULL counting as equal.
    """
    folder = run_dir(spark, "typed_csv_load")
    records = {name: read_records(spark, path).where("not header") for name, path in csv_paths.items()}
    loaded = {name: files.parse_records(raw, schemas.REGISTRY[name], files.FULL_TIMESTAMP)
              for name, raw in records.items()}
    stored = read_dataset_layout(spark, write_dataset(loaded, folder))
    parts = []
    for name, raw in records.items():
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"),
            raw.select(F.count(F.lit(1)).cast("long")).scalar().alias("csv_rows"),
            stored[name].select(F.count(F.lit(1)).cast("long")).scalar().alias("loaded_rows"),
            files.same_rows((sources or loaded)[name], stored[name]).scalar().alias("same_rows")))
    return reduce(DataFrame.unionByName, parts)


def load_csv_inferred(spark: SparkSession, csv_paths: dict[str, str]) -> DataFrame:
    """Load header CSV files that declare no types and write each table in the types found from all its values.

    ``csv_paths`` maps table names to CSV folders.  Returns one row per table and
    column: table_name, column_name, inferred_type, filled_values.
    """
    folder, found = run_dir(spark, "load_csv_inferred"), []
    for name, path in csv_paths.items():
        text = files.read_csv_text(spark, path)
        types = materialize(files.infer_types(text))
        write_table(files.as_inferred(text, types), folder, name)
        found.append(types.select(F.lit(name).alias("table_name"), "column_name", "inferred_type", "filled_values"))
    return reduce(DataFrame.unionByName, found)


def reset_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write a new dataset with the six sized tables emptied and departments kept."""
    ds = load_dataset(spark, root)
    folder = run_dir(spark, "reset_dataset")
    paths = {}
    for name, df in ds.items():
        out = df if name not in schemas.SIZED_TABLES else df.limit(0)
        paths[name] = write_table(out, folder, name)
    return _counts(spark, paths, spark.read.parquet, "table_name", "row_count")


def generate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generate a dataset as large as the given one (same patient count), seed 42.

    Writes ``<name>.parquet`` per table into a new folder and returns the
    row count of each generated table.
    """
    patients = load_table(spark, root, "patients").agg(F.count(F.lit(1)).alias("n")).first()["n"]
    folder = run_dir(spark, "generate_dataset")
    tables = _generate(spark, int(patients), seed=42)
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{folder}/{name}.parquet"
        df.write.parquet(paths[name])
    return _counts(spark, paths, spark.read.parquet, "table_name", "row_count")


def migrate_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write every registry table as a collection of JSON documents, one per line, compressed; return the documents.

    Fails when a written collection has another number of documents than its table has rows.
    """
    ds = load_dataset(spark, root)
    documents = registry_documents(ds)
    folder = run_dir(spark, "migrate_to_documents")
    documents.select("collection", "document").write.partitionBy("collection").text(folder, compression="gzip")
    written = {r["collection"]: r["count"] for r in spark.read.text(folder).groupBy("collection").count().collect()}
    for name, table in ds.items():
        if written.get(name, 0) != table.count():
            raise RuntimeError(f"collection {name} has {written.get(name, 0)} documents, not one per row")
    return documents
