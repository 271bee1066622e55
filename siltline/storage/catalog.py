"""Register stored tables in the Spark catalog so that they can be queried with SQL.

The stored table is the source of truth and the catalog mirrors it. The in-memory catalog therefore
works as well as a metastore: a new session just registers the tables again. All tables are external,
so altering or dropping one never modifies data files.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from siltline.functions.sql_text import literal, quoted
from siltline.storage.table import (
    PARTITION,
    UNPARTITIONED,
    Table,
    TableVersion,
    partition_of,
)

# Table properties that record which stored table and version a catalog entry points to.
LOCATION_PROPERTY = "siltline.home"
VERSION_PROPERTY = "siltline.version"
VIEW = "view"
PENDING_VERSION = "unsettled"


def quoted_table_name(table: Table) -> str:
    """Return the table name, quoted for SQL."""
    return ".".join(map(quoted, table.name.split(".")))


def _get_registered_version(table: Table) -> str | None:
    """Return the version registered in the catalog. If there is none, ensure the database exists and return None.

    Raises ``ValueError`` if the name belongs to a different table or view.
    """
    spark = table.spark
    if not spark.catalog.tableExists(quoted_table_name(table)):
        database = table.name.partition(".")[0]
        database_location = table.location.rpartition("/")[0]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(database_location)}"
        )
        return None
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {quoted_table_name(table)}").collect()
    )
    if properties.get(LOCATION_PROPERTY) != _location_digest(table):
        raise ValueError(
            f"the catalog name {table.name} is taken by something not stored at {table.location}"
        )
    return properties[VERSION_PROPERTY]


def _location_digest(table: Table) -> str:
    """Hash the table location, since Spark redacts property values that contain words such as 'token'."""
    return sha256(table.location.encode()).hexdigest()


def _tblproperties_clause(table: Table, version: object) -> str:
    return f"TBLPROPERTIES ('{LOCATION_PROPERTY}' = '{_location_digest(table)}', '{VERSION_PROPERTY}' = '{version}')"


def _is_single_folder(version: TableVersion) -> bool:
    return set(version.folders) == {UNPARTITIONED}


def _partition_column(version: TableVersion) -> tuple[str, ...]:
    """Return the name and type of the extra partition column, if any. Filters on it enable partition pruning."""
    column = tuple(version.notes.get("partition_column") or ())
    return (
        ()
        if column and column[0].lower() in map(str.lower, version.schema.names)
        else column
    )


def _can_alter_to(previous: TableVersion, current: TableVersion) -> bool:
    is_additive = (
        current.schema.fields[: len(previous.schema)] == previous.schema.fields
    )
    same_layout = _is_single_folder(previous) == _is_single_folder(
        current
    ) and _partition_column(previous) == _partition_column(current)
    return is_additive and same_layout


def _create_table(table: Table) -> TableVersion:
    current = table.current
    columns_ddl = current.schema.toDDL()
    if _is_single_folder(current):
        table_ddl = f"({columns_ddl}) USING parquet LOCATION {literal(current.folders[UNPARTITIONED])}"
        folders = current.folders
    else:
        partition_column_ddl = (
            f"{quoted(column[0])} {column[1]}, "
            if (column := _partition_column(current))
            else ""
        )
        layout_ddl = f"PARTITIONED BY ({partition_column_ddl}{PARTITION} string) LOCATION {literal(table.location)}"
        table_ddl = f"({columns_ddl}) USING parquet {layout_ddl}"
        folders = {}
    table.spark.sql(
        f"CREATE TABLE {quoted_table_name(table)} {table_ddl} {_tblproperties_clause(table, PENDING_VERSION)}"
    )
    return TableVersion(schema=current.schema, folders=folders)


def _alter_table(
    spark: SparkSession, table_name: str, previous: TableVersion, current: TableVersion
) -> None:
    def build_partition_spec(partition: str) -> str:
        value = (
            "NULL"
            if partition_of(partition) == "none"
            else literal(partition_of(partition))
        )
        column_spec = (
            f"{quoted(column[0])} = {value}, "
            if (column := _partition_column(current))
            else ""
        )
        return (
            ""
            if _is_single_folder(current)
            else f"PARTITION ({column_spec}{PARTITION} = {literal(partition)})"
        )

    if added_columns := current.schema.fields[len(previous.schema) :]:
        spark.sql(
            f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(added_columns).toDDL()})"
        )
    if dropped_specs := [
        build_partition_spec(partition)
        for partition in previous.folders
        if partition not in current.folders
    ]:
        spark.sql(f"ALTER TABLE {table_name} DROP {', '.join(dropped_specs)}")
    added_specs = []
    for partition, folder in current.folders.items():
        if partition not in previous.folders:
            added_specs.append(
                f"{build_partition_spec(partition)} LOCATION {literal(folder)}"
            )
        elif previous.folders[partition] != folder:
            spark.sql(
                f"ALTER TABLE {table_name} {build_partition_spec(partition)} SET LOCATION {literal(folder)}"
            )
    if added_specs:
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(added_specs)}")


def register(table: Table) -> None:
    """Register the table's current version in the catalog, altering the entry in place where possible."""
    registered_version = _get_registered_version(table)
    current = table.current
    table_name = quoted_table_name(table)
    if registered_version == str(current.number):
        return
    previous = (
        table.version(int(registered_version))
        if registered_version and registered_version.isdigit()
        else None
    )
    if previous and _can_alter_to(previous, current):
        table.spark.sql(
            f"ALTER TABLE {table_name} SET {_tblproperties_clause(table, PENDING_VERSION)}"
        )
    else:
        if registered_version:
            table.spark.sql(
                f"DROP {'VIEW' if registered_version == VIEW else 'TABLE'} {table_name}"
            )
        previous = _create_table(table)
    _alter_table(table.spark, table_name, previous, current)
    table.spark.sql(
        f"ALTER TABLE {table_name} SET {_tblproperties_clause(table, current.number)}"
    )


def register_view(table: Table, query: str) -> None:
    """Register a view under the table's name, replacing its existing catalog entry."""
    if _get_registered_version(table) not in (None, VIEW):
        table.spark.sql(f"DROP TABLE {quoted_table_name(table)}")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_table_name(table)} {_tblproperties_clause(table, VIEW)} AS {query}"
    )
