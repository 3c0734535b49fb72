"""Discover catalog tables by name pattern, such as the shards of a large table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arguments import quoted
from martwright.operators.reshape import stack, union_tables
from martwright.session import create_small_dataframe

# Maps catalog table types to normalized relation kinds. Unmapped types are only lowercased.
RELATION_KINDS = {
    "managed": "table",
    "base table": "table",
    "materialized view": "materializedview",
}

INVENTORY_SCHEMA = (
    "schema_name string, relation_name string, kind string, row_count bigint"
)


class Relation(NamedTuple):
    """A table or view, in the current catalog by default. Its string form is the lowercase `schema.name`."""

    schema: str
    name: str
    kind: str
    catalog: str | None = None

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}".lower()

    @property
    def identifier(self) -> str:
        return _qualified_identifier(self.catalog, self.schema, self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.identifier)


def normalize_table_type(table_type: str) -> str:
    return RELATION_KINDS.get(table_type.lower().replace("_", " "), table_type.lower())


def relations_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    name_pattern: str,
    exclude: str = "",
    catalog: str | None = None,
) -> list[Relation]:
    """Return a sorted list of matching relations, each with its kind (e.g. table, external or view).

    Patterns use case-insensitive SQL LIKE syntax: % matches any string and _ matches a single
    character. Names matching `exclude` are skipped. `catalog` defaults to the session's current catalog.
    """
    name_col = F.col("tableName")
    table_filter = (
        name_col.ilike(name_pattern) & ~name_col.ilike(exclude) & ~F.col("isTemporary")
    )
    schemas_df = spark.sql(
        f"SHOW SCHEMAS IN {quoted(catalog or spark.catalog.currentCatalog())}"
    ).toDF("schema")
    relations = []
    for (schema,) in schemas_df.where(F.col("schema").ilike(schema_pattern)).collect():
        schema = schema.strip("`")
        for table in (
            spark.sql(f"SHOW TABLES IN {_qualified_identifier(catalog, schema)}")
            .where(table_filter)
            .collect()
        ):
            table_type = spark.catalog.getTable(
                _qualified_identifier(catalog, schema, table.tableName)
            ).tableType
            relations.append(
                Relation(
                    schema, table.tableName, normalize_table_type(table_type), catalog
                )
            )
    return sorted(relations)


def relations_by_prefix(
    spark: SparkSession,
    schema_pattern: str,
    prefix: str,
    exclude: str = "",
    catalog: str | None = None,
) -> list[Relation]:
    """Return relations whose names start with `prefix`. Underscores in the prefix are matched literally."""
    return relations_by_pattern(
        spark, schema_pattern, prefix.replace("_", r"\_") + "%", exclude, catalog
    )


def inventory(
    spark: SparkSession,
    schema_pattern: str,
    name_pattern: str = "%",
    exclude: str = "",
    catalog: str | None = None,
) -> DataFrame:
    """Return the schema, name, kind and exact row count of each `relations_by_pattern` match, if any."""

    def count_rows(relation: Relation) -> DataFrame:
        metadata_cols = (
            F.lit(value.lower())
            for value in (relation.schema, relation.name, relation.kind)
        )
        return (
            relation.read(spark)
            .agg(*metadata_cols, F.count("*"))
            .toDF(*empty_df.columns)
        )

    empty_df = create_small_dataframe(spark, [], INVENTORY_SCHEMA)
    return stack(
        [
            empty_df,
            *map(
                count_rows,
                relations_by_pattern(
                    spark, schema_pattern, name_pattern, exclude, catalog
                ),
            ),
        ]
    )


def stack_relations(
    spark: SparkSession, relations: Sequence[Relation], **options: Any
) -> DataFrame:
    """Union relations by column name, tagging rows with their source `schema.table`. Options go to `union_tables`."""
    return union_tables(
        {str(relation): relation.read(spark) for relation in relations}, **options
    )


def find_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The table or view with this name, or None if it does not exist yet."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def _qualified_identifier(*parts: str | None) -> str:
    return ".".join(map(quoted, filter(None, parts)))
