"""Read the Parquet input tables from a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from windlake.schema import COMPLEX_FEED, PLANT_FEED, Feed
from windlake.session import apply_runtime_defaults

TABLE_SCHEMAS = {
    "plant_readings": PLANT_FEED.delivery_schema,
    "complex_readings": COMPLEX_FEED.delivery_schema,
    "plant_registry": "ceg string, projeto string, spe string",
    "feed_files": (
        "file_name string, feed string, file_month date, published_at timestamp_ntz, "
        "header_text string"
    ),
    "feed_lines": "line_id bigint, file_name string, line_text string",
    "report_requests": (
        "request_id bigint, report string, project_id string, start_date string, "
        "end_date string, agregacao string"
    ),
}


@dataclass(frozen=True)
class InputTables:
    """Lazily reads `<folder>/<table>.parquet` with an explicit schema."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_runtime_defaults(self.spark)

    @property
    def plants(self) -> DataFrame:
        """The plant feed, typed but not cleaned."""
        return self._read("plant_readings")

    @property
    def complexes(self) -> DataFrame:
        """The complex feed, typed but not cleaned."""
        return self._read("complex_readings")

    @property
    def feeds(self) -> dict[Feed, DataFrame]:
        """Both DataFrames keyed by feed, for jobs that apply the same logic to each."""
        return {PLANT_FEED: self.plants, COMPLEX_FEED: self.complexes}

    @property
    def registry(self) -> DataFrame:
        """The owner's plant registry, mapping each plant's core code to its project."""
        return self._read("plant_registry")

    @property
    def files(self) -> DataFrame:
        """The publisher's catalog of monthly files, including each file's header line."""
        return self._read("feed_files")

    @property
    def lines(self) -> DataFrame:
        """The data lines of the monthly files; `line_id` defines their order."""
        return self._read("feed_lines")

    @property
    def requests(self) -> DataFrame:
        """Report requests with their raw, unparsed arguments."""
        return self._read("report_requests")

    def _read(self, table_name: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[table_name])
        return reader.parquet(f"{self.folder}/{table_name}.parquet")
