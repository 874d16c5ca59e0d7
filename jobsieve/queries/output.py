"""Output formatting for query results."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals, used internally for exact scores, to doubles."""
    column_types = {field.name: field.dataType for field in df.schema}
    return df.selectExpr(
        *(
            (
                f"double({name}) AS {name}"
                if isinstance(column_types[name], DecimalType)
                else name
            )
            for name in columns or column_types
        )
    )
