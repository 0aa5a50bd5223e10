"""Column-level operators that support top-level column names containing dots."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name in backticks so Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns, in the given order."""
    return df.select(*map(quoted, columns))


def remove_from_column_names(df: DataFrame, substring: str) -> DataFrame:
    """Remove all occurrences of `substring` from every column name."""
    return df.toDF(*(name.replace(substring, "") for name in df.columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows that have a null in any of the named columns (by default, in any column)."""
    return df.dropna(subset=[quoted(name) for name in columns or df.columns])


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from re-evaluating the expensive expressions behind `columns`.

    Catalyst pushes a filter through a projection by inlining its expressions, but not through a
    generator, even one that produces a single row.
    """
    single_row = F.inline(F.array(F.struct(*map(quoted, columns))))
    other_cols = (quoted(name) for name in df.columns if name not in columns)
    return select_columns(df.select(*other_cols, single_row), df.columns)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame as `stage`, `n_rows`."""
    return union_by_name(
        *(
            df.agg(F.lit(stage).alias("stage"), F.count("*").alias("n_rows"))
            for stage, df in stages.items()
        )
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Reorder and cast columns by name to match `schema`. Missing ones get their default or null."""
    extra_cols = set(df.columns) - set(schema.names)
    if extra_cols:
        raise ValueError(f"the table has no columns named {sorted(extra_cols)}")
    missing_cols = {
        name: F.lit(defaults.get(name))
        for name in schema.names
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(
        *(
            F.col(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
