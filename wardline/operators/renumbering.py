"""New ids for patients, doctors and appointments, carried to every reference."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import schemas

# The tables that refer to each renumbered table by its key.
REFERENCES = {
    "patients": ("appointments",),
    "doctors": ("doctor_specializations", "appointments"),
    "appointments": ("prescriptions", "billing"),
}


def references(ds: dict[str, DataFrame], name: str) -> DataFrame:
    """(id, references): how often each id of table ``name`` is referred to, stored or not."""
    key = schemas.KEY[name]
    named = [ds[other].select(F.col(key).alias("id")).where("id is not null").groupBy("id").agg(F.count("*").alias("n"))
             for other in REFERENCES[name]]
    return reduce(DataFrame.unionByName, named).groupBy("id").agg(F.sum("n").alias("references"))


def _moved(table: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    new = moves.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    return (table.join(new, F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce("_new", column)).select(*table.columns))


def renumber_registry(ds: dict[str, DataFrame], mapping: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply ``mapping`` (table_name, old_id, new_id) to stored ids and the references to them.

    Returns one row per stored patient, doctor and appointment (table_name, old_id,
    new_id, moved_references) and the changed tables.  Ids that the mapping leaves
    out stay, as do references to no stored row.  A mapping that names an id twice,
    gives two rows one id, or gives a row an id that a reference to no stored row
    already uses, is refused as a whole with a ValueError.
    """
    changed = {name: ds[name] for name in schemas.SIZED_TABLES}
    outcomes = []
    for name, holders in REFERENCES.items():
        key = schemas.KEY[name]
        wanted = mapping.where(F.col("table_name") == name).select("old_id", "new_id")
        moves = (ds[name].select(F.col(key).alias("old_id")).join(wanted, "old_id", "left")
                 .select("old_id", F.coalesce("new_id", "old_id").alias("new_id")))
        used = references(ds, name)
        loose = used.join(moves, F.col("id") == F.col("old_id"), "left_anti").select("id")
        taken = moves.select(F.col("new_id").alias("id")).unionByName(loose)
        if not taken.groupBy("id").count().where("count > 1").isEmpty():
            raise ValueError(f"the new ids of {name} collide")
        n_moved = F.when(F.col("new_id") != F.col("old_id"), F.coalesce("references", F.lit(0))).otherwise(0)
        outcomes.append(moves.join(used, F.col("old_id") == F.col("id"), "left").select(
            F.lit(name).alias("table_name"), "old_id", "new_id", n_moved.cast("long").alias("moved_references")))
        for table in (name, *holders):
            changed[table] = _moved(changed[table], key, moves)
    return reduce(DataFrame.unionByName, outcomes), changed
