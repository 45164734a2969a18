"""CSV export of the daily fact for an outside BI tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the export: UTF-8, comma separated, double-quote quoting with
# inner quotes doubled, NULL as an empty unquoted field, white space kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def as_text(df: DataFrame) -> DataFrame:
    """Render every column as text: dates yyyy-MM-dd, integers plain, decimals with their scale.

    A decimal cast to text keeps all its scale digits and no exponent (a
    scale of 6 always prints six places), so money is never rounded here.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        c = F.date_format(c, "yyyy-MM-dd") if isinstance(f.dataType, T.DateType) else c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-carrying CSV files into the folder ``path``."""
    as_text(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported files back with every field as text.

    NULL is an empty field without quotes and empty text one with quotes; a null
    value that no text holds keeps the reader from taking both for NULL.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.options(**CSV_OPTIONS).option("nullValue", "\x00").option("multiLine", "true").schema(schema).csv(path)


class ExportMismatch(RuntimeError):
    """The files read back do not hold one row per exported row."""


def export_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as CSV, read the files back as text and check the row count.

    ``df`` should be a stored table (cheap to count twice).  Returns the rows
    read back.
    """
    export_csv(df, path)
    back = read_csv_text(df.sparkSession, path, df.columns)
    expected, got = df.count(), back.count()
    if expected != got:
        raise ExportMismatch(f"{path}: wrote {expected} rows, read back {got}")
    return back
