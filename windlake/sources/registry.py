"""Read and validate the owner's plant registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from windlake.errors import InvalidInputError, MissingTableError
from windlake.schema import CODE, PROJECT
from windlake.sources import filesystem


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-delimited registry CSV. All columns are strings to keep leading zeros."""
    if not filesystem.exists(spark, path):
        raise MissingTableError(f"The registry is missing at {path}")
    registry = spark.read.csv(
        filesystem.escape_glob(path), sep=";", header=True, escape='"', multiLine=True
    )
    missing_columns = [
        column for column in (CODE, PROJECT) if column not in registry.columns
    ]
    if missing_columns:
        raise InvalidInputError(
            f"The registry at {path} lacks the columns {missing_columns}"
        )
    return registry.filter(isnotnull(CODE)).fillna("", [PROJECT])


def require_unique_codes(registry: DataFrame) -> None:
    """Raise `InvalidInputError` on duplicate plant codes, which would fan out readings in joins."""
    duplicate_codes = registry.groupBy(CODE).count().filter("count > 1")
    n_duplicates, example_code = duplicate_codes.agg(count("*"), F.min(CODE)).first()
    if n_duplicates:
        raise InvalidInputError(
            f"The registry repeats {n_duplicates} code(s), such as {example_code}"
        )
