"""Read Parquet files and partitioned tables with consistent column types."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from soletra import storage
from soletra.errors import MissingInputError
from soletra.schema import PANEL_SCHEMA
from soletra.sources.translation import ENGLISH_NAMES


def _reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a DataFrameReader, or raise `MissingInputError` if the path does not exist."""
    if not storage.exists(spark, path):
        raise MissingInputError(f"no table at {path}")
    return spark.read


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns in `schema`, in order, without schema inference.

    Columns missing from some loads are read as typed nulls, and partition values are cast to their
    declared types. An empty folder returns an empty DataFrame.
    """
    df = _reader(spark, path).schema(schema).parquet(path)
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read with schema merging, for jobs that need to detect missing columns.

    Silver columns, in English or Portuguese, keep their declared types even when they are partition columns.
    """
    try:
        df = _reader(spark, path).option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise MissingInputError(f"no files at {path}") from error
    declared_types = {field.name: field.dataType for field in PANEL_SCHEMA}
    schema = StructType(
        [
            StructField(
                field.name,
                declared_types.get(
                    ENGLISH_NAMES.get(field.name, field.name), field.dataType
                ),
            )
            for field in df.schema
        ]
    )
    return (
        df
        if schema.simpleString() == df.schema.simpleString()
        else spark.read.schema(schema).parquet(path)
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any `schema` columns missing from `df` as typed nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in missing_fields
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df
