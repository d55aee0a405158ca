"""Column names and feed schemas.

Stored columns keep the grid operator's Portuguese names so that tables match the source
files. The constants provide English aliases for use in code.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Both feeds
INSTANT = "din_instante"

# Plant feed
CODE = "ceg"
COMPLEX = "nom_conjuntousina"
SUBSYSTEM = "id_subsistema"
WIND = "val_ventoverificado"
FLAG = "flg_dadoventoinvalido"
ESTIMATED = "val_geracaoestimada"
VERIFIED = "val_geracaoverificada"

# Complex feed
COMPLEX_NAME = "nom_usina"
STATE = "nom_estado"
LIMITED_GENERATION = "val_geracaolimitada"
REFERENCE_GENERATION = "val_geracaoreferencia"
RESTRICTION_REASON = "cod_razaorestricao"
RESTRICTION_DESCRIPTION = "dsc_restricao"

# Lineage columns, always excluded from row comparisons
FILE_MONTH = "file_month"
FILE_NAME = "file_name"
BATCH_NO = "batch_no"
LINEAGE_COLUMNS = (FILE_MONTH, FILE_NAME, BATCH_NO)

# Derived from the feeds and the registry
PROJECT = "projeto"
CORE_CODE = "core"
NAME_KEY = "name_key"
YEAR_MONTH = "ano_mes"
LOAD_MONTH = "load_month"
READING_DATE = "reading_date"
SLOT_NO = "slot_no"

# Warehouse keys
MINUTE_TIMESTAMP = "data_hora"
TIME_ID = "id_tempo"
PLANT_ID = "id_spe"
COMPLEX_ID = "id_conjunto"
TIME_FK = "fk_tempo"
PLANT_FK = "fk_spe"
COMPLEX_FK = "fk_conjunto"

# Report measures
TOTAL_MW = "geracao_total_mw"
RESTRICTED_HOURS = "horas_restricao"
LOST_MWH = "energia_mwh_perdida"


@dataclass(frozen=True)
class Feed:
    """One of the grid operator's half-hourly feeds.

    Attributes:
        name: The publisher's name for the feed, also used as its directory name.
        schema: The expected schema of each file.
        name_column: The column containing the complex name.
        headline: The measure column summed for control totals.
    """

    name: str
    schema: StructType
    name_column: str
    headline: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def delivery_schema(self) -> StructType:
        """The feed schema plus a column for the month of each row's source file."""
        return StructType(list(self.schema)).add(FILE_MONTH, DateType())


PLANT_FEED = Feed(
    name="detalhamento",
    schema=StructType()
    .add(CODE, StringType())
    .add(COMPLEX, StringType())
    .add(SUBSYSTEM, StringType())
    .add(INSTANT, TimestampNTZType())
    .add(WIND, DoubleType())
    .add(FLAG, DoubleType())
    .add(ESTIMATED, DoubleType())
    .add(VERIFIED, DoubleType()),
    name_column=COMPLEX,
    headline=VERIFIED,
)

COMPLEX_FEED = Feed(
    name="usinas",
    schema=StructType()
    .add(COMPLEX_NAME, StringType())
    .add(STATE, StringType())
    .add(INSTANT, TimestampNTZType())
    .add(LIMITED_GENERATION, DoubleType())
    .add(REFERENCE_GENERATION, DoubleType())
    .add(RESTRICTION_REASON, StringType()),
    name_column=COMPLEX_NAME,
    headline=LIMITED_GENERATION,
)

FEEDS = (PLANT_FEED, COMPLEX_FEED)
