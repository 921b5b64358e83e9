"""DataFrame and column helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.functions.scoring import all_of


def stack(row_specs: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that emits one row per mapping of names to columns or literals."""
    return F.inline(
        F.array(*(F.struct(*alias_columns(row_spec)) for row_spec in row_specs))
    )


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal in a mapping with its key."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def left_join_nulls_equal(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join on identically named columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Spark pushes a plain `where` below the projection that defines its columns and inlines their
    expressions at every reference, which for string parsing costs more than the rest of the scan.
    A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
