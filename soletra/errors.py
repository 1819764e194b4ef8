"""Job exceptions and error-handling helpers."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame


class JobError(Exception):
    """Base class for job failures that an operator can act on."""


class InvalidRequestError(JobError, ValueError):
    """A job received invalid parameters."""


class MissingInputError(JobError):
    """A required table, file or model is missing or empty."""


class MissingColumnsError(JobError):
    """A table is missing required columns."""


class TrainingError(JobError):
    """The requested model cannot be trained on the available data."""


# Operational failures, as opposed to bugs: the job's own errors, plus Spark and storage errors.
JOB_FAILURES = (JobError, PySparkException, Py4JJavaError)


def is_input_error(error: Exception) -> bool:
    """Return whether an error comes from the input (e.g. a missing table or corrupt file) rather than the cluster."""
    return isinstance(error, JobError | AnalysisException) or "FAILED_READ_FILE" in str(
        error
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without any stack trace or query plan."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if the DataFrame is missing any of the given columns."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(f"absent columns: {', '.join(missing_columns)}")
