"""Export of query results for other tools, by default as CSV that round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, as in RFC 4180. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Cap the file size because multiline CSV files are not splittable.
_ROWS_PER_CSV_FILE = 1_000_000


def export_result(df: DataFrame, path: str, format: str = "csv") -> None:
    """Write a result to the directory ``path``, which must not exist. Sort order is preserved across files."""
    writer = df.write.format(format).mode("errorifexists").options(**_TIMESTAMP_OPTIONS)
    if format == "csv":
        writer = writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_CSV_FILE)
    writer.save(path)


def read_result(
    spark: SparkSession, path: str, schema: StructType, format: str = "csv"
) -> DataFrame:
    reader = spark.read.format(format).schema(schema).options(**_TIMESTAMP_OPTIONS)
    if format == "csv":
        # Spark reads any string equal to nullValue as null, so use a sentinel that no field contains.
        reader = reader.options(
            **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
        )
    return reader.load(path)
