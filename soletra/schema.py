"""Column names, allowed values and schemas shared across layers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE, TIMESTAMP = DateType(), TimestampType()

# The codes of Brazil's 26 states and its federal district.
STATE_CODES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)
# The five regions from north to south; a region's code is its 1-based index.
REGIONS = ("Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul")

KEY = ("municipality_id", "year")
PARTITION_COLUMNS = ("year", "state_code")
RATE_RANGE = (0, 100)
TARGET_LEVELS = ("municipality", "state", "national")
TARGET_YEARS = tuple(range(2024, 2031))
LEVEL_COLUMNS = tuple(f"proficiency_level_{level}_ratio" for level in range(9))
TARGET_BAND = "municipality_target_literacy_level"


def target_column(level: str, year: int) -> str:
    """Return the name of the literacy target column for the given level and year."""
    return f"{level}_target_literacy_{year}"


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _target_fields(level: str) -> dict[str, DataType]:
    band_field = {TARGET_BAND: TEXT} if level == "municipality" else {}
    yearly_fields = {target_column(level, year): DOUBLE for year in TARGET_YEARS}
    return {
        f"{level}_target_base_rate": DOUBLE,
        f"{level}_target_participation_rate": DOUBLE,
        **band_field,
        **yearly_fields,
    }


SILVER_SCHEMA = table_schema(
    municipality_id=TEXT,
    year=INT,
    state_code=TEXT,
    municipality_name=TEXT,
    state_name=TEXT,
    region=TEXT,
    source=TEXT,
    literacy_rate=DOUBLE,
    avg_portuguese_score=DOUBLE,
    **dict.fromkeys(LEVEL_COLUMNS, DOUBLE),
    **_target_fields("municipality"),
    **_target_fields("state"),
    **_target_fields("national"),
    state_indicator_literacy_rate=DOUBLE,
)
# The panel is the analyst-facing form of Silver. It may contain duplicate keys; `row_no` records the load order.
PANEL_SCHEMA = StructType([StructField("row_no", LONG), *SILVER_SCHEMA])
MEASURES = tuple(field.name for field in SILVER_SCHEMA if field.dataType == DOUBLE)

EVENT_SCHEMA = table_schema(
    event_id=TEXT,
    municipality_id=TEXT,
    state_code=TEXT,
    year=INT,
    literacy_percentage=DOUBLE,
    source=TEXT,
    event_timestamp=TEXT,
)
STREAM_RECORD_SCHEMA = table_schema(
    sequence_number=LONG,
    request_id=TEXT,
    partition_key=TEXT,
    arrived_at=TimestampNTZType(),
    payload_base64=TEXT,
)
LANDING_FILE_SCHEMA = table_schema(file_id=LONG, file_path=TEXT, content=TEXT)
DOWNLOAD_FILE_SCHEMA = table_schema(
    file_id=LONG, folder=TEXT, file_name=TEXT, content=BinaryType()
)
