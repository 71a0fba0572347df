"""Helpers for distinguishing Spark failures from bugs and formatting error messages."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)
# Spark error conditions for corrupt files or incompatible schemas.
_BAD_FILE_ERROR_PATTERN = re.compile(
    r"\[(?:FAILED_READ_FILE\.(?!FILE_NOT_EXIST)|CANNOT_MERGE_|PARQUET_|UNABLE_TO_INFER_SCHEMA)"
)


def is_bad_file_error(error: BaseException) -> bool:
    """Return whether a job failed because of bad input files rather than, for example, a lost executor."""
    return _BAD_FILE_ERROR_PATTERN.search(str(error)) is not None


def error_message(error: BaseException) -> str:
    """Return the error message without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (
        message.partition("JVM stacktrace:")[0].partition("\n\tat ")[0].strip()
        or type(error).__name__
    )
