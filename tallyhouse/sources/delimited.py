"""Lossless CSV I/O: null is an empty field, an empty string is `""`, and embedded quotes are doubled."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import pending_folder

# Holds the raw text of a record with the wrong field count or an unparseable number, and is null otherwise.
MALFORMED_RECORD_COLUMN = "malformed_record"

# Values may contain line breaks, so the files aren't splittable. Cap the number of records in each.
MAX_RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, target: str) -> None:
    """Write CSV files to a new folder, each with a header and at most `MAX_RECORDS_PER_FILE` records."""
    with pending_folder(df.sparkSession, target) as pending_path:
        df.write.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=MAX_RECORDS_PER_FILE
        ).csv(pending_path)


def detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator of CSV files from the first header line."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_separator: str = "\n",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, applying `schema` by position and appending `MALFORMED_RECORD_COLUMN`.

    With `multi_line`, values may contain line breaks, but files can't be split across tasks.
    """
    # Spark also reads quoted empty strings as null unless nullValue is set. Use a random sentinel that no file contains.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "columnNameOfCorruptRecord": MALFORMED_RECORD_COLUMN,
    }
    reader = spark.read.schema(
        StructType(list(schema)).add(MALFORMED_RECORD_COLUMN, "string")
    )
    return reader.options(
        **options, multiLine=multi_line, lineSep=line_separator, mode="PERMISSIVE"
    ).csv(path)
