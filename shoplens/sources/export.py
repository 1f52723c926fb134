"""Delimited-text export for downstream tools.

Files are comma-separated UTF-8 with a header line. A field is quoted when it
holds a comma, quote or line break, and quotes inside it are doubled; NULL is
an empty unquoted field while the empty string is ``""``; dates are
``YYYY-MM-DD``, decimals plain with their scale, and spaces are kept as they
are. Reading a folder back with :func:`read_delimited` and the same schema gives
the exported rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Writes ``df`` as delimited text files into a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


# When reading, an unquoted empty field must become NULL and a quoted one the
# empty string. The parser reports the former as ``nullValue``, so that is set
# to a marker no text field holds, and the latter as ``emptyValue``.
_READ_OVERRIDES = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def read_delimited(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Reads a folder written by :func:`write_delimited` with the given schema."""
    return spark.read.schema(schema).options(**{**CSV_OPTIONS, **_READ_OVERRIDES}).csv(folder)
