"""Register stored tables in the Spark catalog so any session can query their current data by name.

A published table is a view over an external table that references exactly one version's directories. Each new
version gets its own external table, and the view is switched to it atomically once it is fully registered.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from martwright.folders import Folder
from martwright.functions.arguments import quoted, sql_string_literal
from martwright.sources.catalog import relations_by_prefix
from martwright.tables.table import NULL_PARTITION, Table
from martwright.tables.warehouse import Warehouse


def publish_table(warehouse: Warehouse, name: str, schema: str) -> None:
    """Publish the table's current version as `<schema>.<name>` without copying, moving or deleting files.

    External tables are registered in `<schema>_versions`. The previous version is retained for
    in-flight queries.
    """
    spark = warehouse.spark
    versions_schema = f"{schema}_versions"
    table = warehouse.table(name)
    columns = ", ".join(map(quoted, table.read(()).columns))
    _ensure_schema_exists(warehouse, versions_schema)
    existing_versions = {
        int(version_match[1]): relation
        for relation in relations_by_prefix(
            spark, versions_schema.replace("_", r"\_"), f"{name}_"
        )
        if relation.kind == "external"
        and (version_match := re.fullmatch(r"_(\d+)", relation.name[len(name) :]))
    }
    version_identifier = f"{quoted(versions_schema)}.{quoted(f'{name}_{max(existing_versions, default=0) + 1}')}"
    _register_table_version(table, version_identifier)
    previous_view_sql = _get_view_definition(spark, schema, name)
    publish_view(warehouse, name, schema, f"SELECT {columns} FROM {version_identifier}")
    for relation in existing_versions.values():
        if not previous_view_sql.lower().endswith(relation.identifier.lower()):
            spark.sql(f"DROP TABLE {relation.identifier}")


def publish_view(warehouse: Warehouse, name: str, schema: str, query: str) -> None:
    """Create or alter a persistent view. Replacing it instead would briefly leave the name unresolvable."""
    view = f"{quoted(schema)}.{quoted(name)}"
    _ensure_schema_exists(warehouse, schema)
    warehouse.spark.sql(
        f"{'ALTER' if warehouse.spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _ensure_schema_exists(warehouse: Warehouse, schema: str) -> None:
    location = Folder(warehouse.spark, f"{warehouse.path}/schemas/{schema}").uri
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {sql_string_literal(location)}"
    )


def _get_view_definition(spark: SparkSession, schema: str, name: str) -> str:
    view = f"{quoted(schema)}.{quoted(name)}"
    metadata_rows = (
        spark.sql(f"DESCRIBE EXTENDED {view}").collect()
        if spark.catalog.tableExists(view)
        else []
    )
    return next(
        (row.data_type for row in metadata_rows if row.col_name == "View Text"), ""
    )


def _register_table_version(table: Table, name: str) -> None:
    """Create an external table and register each current `write=<load>/<column>=<value>` directory as a partition."""
    partition_cols = {"write": "string"} | (
        {table.partitioning.name: "bigint"} if table.partitioning else {}
    )
    extra_col_defs = [
        f"{quoted(col)} {dtype}"
        for col, dtype in partition_cols.items()
        if col not in table.schema.names
    ]
    data_dir = f"{table.path}/data/"
    table.spark.sql(
        f"CREATE TABLE {name} ({', '.join([table.schema.toDDL(), *extra_col_defs])}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))}) LOCATION {sql_string_literal(Folder(table.spark, data_dir).uri)}"
    )

    def build_partition_spec(folder: str) -> str:
        values = (
            segment.rpartition("=")[2]
            for segment in folder.removeprefix(data_dir).split("/")
        )
        literals = (
            "NULL" if value == NULL_PARTITION else sql_string_literal(value)
            for value in values
        )
        return f"PARTITION ({', '.join(f'{quoted(col)} = {literal}' for col, literal in zip(partition_cols, literals))})"

    if table.folders():
        table.spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(build_partition_spec, table.folders()))}"
        )
