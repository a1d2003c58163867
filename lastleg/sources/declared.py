"""Schema enforcement and validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types do not match the expected schema."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types.

    An invalid cast fails the job, regardless of ANSI mode, instead of silently overflowing or returning null.
    """
    missing_cols = [name for name in schema.names if name not in df.columns]
    if missing_cols:
        raise SchemaMismatch(f"missing columns: {', '.join(missing_cols)}")
    actual = df.schema
    return df.selectExpr(
        *(
            (
                field.name
                if actual[field.name].dataType == field.dataType
                else _checked_cast(field)
            )
            for field in schema
        )
    )


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise `SchemaMismatch` unless the DataFrame has exactly the expected columns and types."""
    actual = df.schema.simpleString()
    expected = schema.simpleString()
    if actual != expected:
        raise SchemaMismatch(f"expected {expected} but found {actual}")


def _checked_cast(field: StructField) -> str:
    name = field.name
    data_type = field.dataType.simpleString()
    error_expr = f"raise_error(concat('{name} does not fit {data_type}: ', cast({name} AS string)))"
    return f"coalesce(try_cast({name} AS {data_type}), if({name} IS NULL, NULL, {error_expr})) AS {name}"
