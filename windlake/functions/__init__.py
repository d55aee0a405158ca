"""Column expressions. All use Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_non_nullable(value: Column, placeholder: str | int) -> Column:
    """Mark a computed key that is never null as non-nullable; the placeholder is never returned.

    Spark adds a null filter before joining on a nullable key, which evaluates the key twice.
    """
    return coalesce(value, lit(placeholder))
