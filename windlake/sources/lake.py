"""Data lake layout: the paths of all files and tables under a root directory."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from windlake.functions.instants import time_key_month_label
from windlake.schema import (
    COMPLEX_FK,
    READING_DATE,
    LOAD_MONTH,
    YEAR_MONTH,
    PLANT_FK,
    PROJECT,
    TIME_FK,
    Feed,
)
from windlake.session import apply_runtime_defaults
from windlake.sources.scratch import create_scratch_folder
from windlake.sources.tables import Table

CLEAN_PLANTS = "detalhamento_consolidado"
CLEAN_COMPLEXES = "usinas_consolidado"
PORTFOLIO_PLANTS = "detalhamento_final"
PORTFOLIO_COMPLEXES = "usinas_final"
ANALYTIC = "dataset_analitico"
NAME_SPELLINGS = "name_spellings"

TIME_DIMENSION = "dim_tempo"
COMPLEX_DIMENSION = "dim_conjunto"
PLANT_DIMENSION = "dim_spe"
GENERATION_FACT = "fato_geracao_spe"
RESTRICTION_FACT = "facto_restricao_conjunto"

CURRENT_READINGS = "current_readings"
PLANT_KEYS = "plant_keys"
COMPLEX_HISTORY = "plant_complex_history"
READING_SKETCHES = "reading_sketches"

DIMENSION_TABLES = (TIME_DIMENSION, COMPLEX_DIMENSION, PLANT_DIMENSION)
FACT_TABLES = (GENERATION_FACT, RESTRICTION_FACT)
WAREHOUSE_TABLES = (*DIMENSION_TABLES, *FACT_TABLES)

_PARTITION_COLUMNS = {
    ANALYTIC: (PROJECT, YEAR_MONTH),
    GENERATION_FACT: (YEAR_MONTH,),
    RESTRICTION_FACT: (YEAR_MONTH,),
    CURRENT_READINGS: (READING_DATE,),
    READING_SKETCHES: (LOAD_MONTH,),
}
_SORT_COLUMNS = {
    GENERATION_FACT: (PLANT_FK, TIME_FK),
    RESTRICTION_FACT: (COMPLEX_FK, TIME_FK),
}


class Warehouse:
    """A snowflake schema of three dimensions and two fact tables, each loaded on first use."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = cache(load_table)

    def table(self, name: str) -> DataFrame:
        """Return a warehouse table without the `ano_mes` partition column."""
        return self._load(name).drop(YEAR_MONTH)

    def by_month(self, fact_name: str) -> DataFrame:
        """Return a fact table with `ano_mes`, which enables partition pruning on stored tables."""
        df = self._load(fact_name)
        return (
            df
            if YEAR_MONTH in df.columns
            else df.withColumn(YEAR_MONTH, time_key_month_label(TIME_FK))
        )

    def as_stored(self, name: str) -> DataFrame:
        """Return a warehouse table as stored in the lake, including any partition column."""
        return self.by_month(name) if name in FACT_TABLES else self.table(name)

    @property
    def times(self) -> DataFrame:
        return self.table(TIME_DIMENSION)

    @property
    def complexes(self) -> DataFrame:
        return self.table(COMPLEX_DIMENSION)

    @property
    def plants(self) -> DataFrame:
        return self.table(PLANT_DIMENSION)

    @property
    def generation(self) -> DataFrame:
        return self.table(GENERATION_FACT)

    @property
    def restrictions(self) -> DataFrame:
        return self.table(RESTRICTION_FACT)

    def create_views(self) -> None:
        """Register each warehouse table as a temporary view of the same name for `spark.sql`."""
        for name in WAREHOUSE_TABLES:
            self.table(name).createOrReplaceTempView(name)


@dataclass(frozen=True)
class Lake:
    """The directory layout for raw files, processed tables, the warehouse and reports."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        apply_runtime_defaults(self.spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in scratch storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    @property
    def raw_root(self) -> str:
        return f"{self.root}/raw"

    @property
    def registry_file(self) -> str:
        return f"{self.root}/registry.csv"

    def raw_folder(self, feed: Feed) -> str:
        """Return the directory containing a feed's monthly CSV files."""
        return f"{self.raw_root}/{feed.name}"

    def table(self, name: str) -> Table:
        """Return a table in the processed or warehouse zone."""
        zone = "warehouse" if name in WAREHOUSE_TABLES else "processed"
        path = f"{self.root}/{zone}/{name}"
        return Table(
            self.spark,
            path,
            _PARTITION_COLUMNS.get(name, ()),
            _SORT_COLUMNS.get(name, ()),
        )

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for lines that failed to parse."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")

    def report(self, name: str) -> Table:
        """Return a report table holding results from the latest run."""
        return Table(self.spark, f"{self.root}/reports/{name}")

    def read_analytic(self) -> DataFrame:
        """Read the analytic table, restoring empty project codes that Spark partitions as null."""
        return self.table(ANALYTIC).read().fillna("", [PROJECT])

    def warehouse(self) -> Warehouse:
        """Return the stored warehouse. Accessing a missing table raises `MissingTableError`."""
        return Warehouse(self.spark, lambda name: self.table(name).read())
