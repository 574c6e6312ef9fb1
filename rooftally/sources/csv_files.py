"""CSV reading and writing for the site's shared listings and account files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftally.schema import to_ddl
from rooftally.session import WIDE_TABLE_SETTINGS, default_settings

# RFC 4180 quoting. Spark's defaults would escape with backslashes and drop a NUL next to a quote.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# The defaults would also trim whitespace on write, and convert carriage returns inside values to line feeds on read.
_LOSSLESS_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. An empty DataFrame produces a header-only file."""
    with default_settings(df.sparkSession, WIDE_TABLE_SETTINGS):
        df.write.options(**_LOSSLESS_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    """Read :func:`write_csv` output. Empty strings become null; a header mismatch or malformed value fails the read."""
    reader = spark.read.schema(to_ddl(schema)).options(
        **_LOSSLESS_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(list(paths))
