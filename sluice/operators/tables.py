"""Catalog tables: scan, create-if-needed, append, replace and insert.

Tables are Parquet tables in the session catalog. A replace never drops
or empties the old contents before the new ones are complete: the new
rows are written to a fresh version folder and the table is then
repointed to it in one catalog update, so a failed load leaves the table
as it was. Appends check types first and refuse any that could lose digits (a
DOUBLE for a BIGINT column, or a BIGINT, which may exceed 2^53, for a DOUBLE
one).

``write_branches`` fills several tables in one pass over their common input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

_WIDENING = {
    ("int", "bigint"), ("smallint", "bigint"), ("tinyint", "bigint"), ("smallint", "int"),
    ("tinyint", "int"), ("tinyint", "smallint"), ("float", "double"), ("int", "double"),
    ("smallint", "double"), ("tinyint", "double"), ("date", "timestamp"),
    ("void", "*"),
}


class SchemaMismatch(ValueError):
    """Raised when rows cannot be written to a table without losing data."""


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """``CREATE DATABASE IF NOT EXISTS`` (optionally at a given location)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    return database


def database_or_fresh(spark: SparkSession, database: str | None, label: str) -> str:
    """``database`` (created if missing), or a new database for this run."""
    return ensure_database(spark, database) if database else fresh_database(spark, label)


def fresh_database(spark: SparkSession, label: str) -> str:
    """A new database under the shared checkpoint folder, for one run."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return ensure_database(spark, name, scratch_path(spark, name))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def scan(spark: SparkSession, table: str) -> DataFrame:
    """``FROM table``: a lazy scan of a qualified table name."""
    return spark.table(table)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"no location for {table}")


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> bool:
    """Create ``table`` with ``schema`` if it is missing. True if created."""
    if table_exists(spark, table):
        return False
    db = table.split(".")[0] if "." in table else None
    base = None
    if db:
        base = spark.sql(f"DESCRIBE DATABASE EXTENDED `{db}`").where("info_name = 'Location'").first()
    name = table.split(".")[-1]
    loc = f"{base['info_value'].rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}" if base else None
    loc_sql = f" LOCATION '{loc}'" if loc else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{loc_sql}")
    return True


def check_compatible(source: T.StructType, target: T.StructType, by_name: bool = True) -> None:
    """Raise ``SchemaMismatch`` unless every source column fits its target."""
    if by_name:
        tmap = {f.name.lower(): f.dataType for f in target.fields}
        pairs = []
        for f in source.fields:
            if f.name.lower() not in tmap:
                raise SchemaMismatch(f"column {f.name} is not in the target table")
            pairs.append((f.name, f.dataType, tmap[f.name.lower()]))
    else:
        if len(source.fields) != len(target.fields):
            raise SchemaMismatch(f"{len(source.fields)} columns for a {len(target.fields)}-column table")
        pairs = [(s.name, s.dataType, t.dataType) for s, t in zip(source.fields, target.fields)]
    for name, s, t in pairs:
        ss, ts = s.simpleString(), t.simpleString()
        if ss == ts or (ss, ts) in _WIDENING or ss == "void":
            continue
        raise SchemaMismatch(f"column {name}: cannot write {ss} into {ts}")


def append_table(df: DataFrame, table: str) -> None:
    """Append rows by column name, keeping existing rows and duplicates.

    Creates the table from ``df``'s schema when it is missing.
    """
    spark = df.sparkSession
    ensure_table(spark, table, df.schema)
    target = spark.table(table).schema
    check_compatible(df.schema, target, by_name=True)
    df.select(*[f.name for f in target.fields]).write.insertInto(table, overwrite=False)


def insert_select(df: DataFrame, table: str) -> None:
    """``INSERT INTO table SELECT ...``: append by position to an existing table."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        raise ValueError(f"table {table} does not exist")
    check_compatible(df.schema, spark.table(table).schema, by_name=False)
    df.write.insertInto(table, overwrite=False)


def replace_table(df: DataFrame, table: str) -> None:
    """Replace the contents of ``table`` as one step.

    The rows are written to a new version folder beside the current one;
    only when that write has committed is the table repointed to it. A
    failure at any earlier point leaves the old contents whole.
    """
    spark = df.sparkSession
    ensure_table(spark, table, df.schema)
    target = spark.table(table).schema
    check_compatible(df.schema, target, by_name=True)
    current = table_location(spark, table).rstrip("/")
    parent = current.rsplit("/", 1)[0]
    new_loc = f"{parent}/v-{uuid.uuid4().hex[:12]}"
    df.select(*[f.name for f in target.fields]).write.mode("errorifexists").parquet(new_loc)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_loc}'")
    spark.catalog.refreshTable(table)


def write_branches(df: DataFrame, tables: dict[str, tuple[str, T.StructType]], run: str | None = None, label: str = "branch") -> None:
    """Append each row to the table of its branch, reading ``df`` once.

    ``tables`` names a table and its columns for every value of ``label``; rows
    of other branches are left out. The tables share one folder, which the
    write partitions by branch, and each is registered over its own part of it.
    With a ``run``, its rows form partitions of their own (column ``run``), and
    writing the same run again replaces them. All tables of a call are created
    by the first such call.
    """
    spark = df.sparkSession
    first = next(iter(tables.values()))[0]
    if table_exists(spark, first):
        root = table_location(spark, first).rstrip("/").rsplit("/", 1)[0]
    else:
        found = spark.sql(f"DESCRIBE DATABASE EXTENDED `{first.split('.')[0]}`").where("info_name = 'Location'").first()
        root = f"{found['info_value'].rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    for branch, (table, schema) in tables.items():
        folder = f"{root}/{label}={branch}"
        if not table_exists(spark, table):
            parts = ", `run` STRING) USING parquet PARTITIONED BY (`run`)" if run else ") USING parquet"
            spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}{parts} LOCATION '{folder}'")
        elif table_location(spark, table).rstrip("/") != folder:
            raise ValueError(f"{table} is not stored with {first}")
        check_compatible(schema, df.schema)
        check_compatible(schema, spark.table(table).schema)
    rows = df.where(F.col(label).isin(*tables))
    if run:
        rows.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(label, "run").parquet(root)
    else:
        rows.write.mode("append").partitionBy(label).parquet(root)
    for table, _ in tables.values():
        if run:
            spark.sql(f"MSCK REPAIR TABLE {table}")
        spark.catalog.refreshTable(table)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL text over catalog tables, with named parameters."""
    return spark.sql(text, args=args) if args else spark.sql(text)
