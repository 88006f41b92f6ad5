"""CSV folders with a header, read back by column name with their types.

Spark's CSV reader binds an explicit schema by position and reads ``inf``
as null, so tables are read as text and each column is converted by name.
Doubles are written in Spark's own text form (``Infinity``, ``-Infinity``),
which ``try_cast`` reads back.  Nulls are written as empty fields and empty
text as two quotes; blanks, quotes and line breaks in text are kept, and times
keep their microseconds and zone.  Large files are split among tasks, unless text in
them holds line breaks; such a table should come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TEXT_AS_IS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "lineSep": "\n"}
TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Stands for an empty field while reading, so that it differs from quoted empty text.
NO_VALUE = "\x00null"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a header CSV folder (empty field for null)."""
    df.write.mode("overwrite").options(**TEXT_AS_IS, nullValue="", emptyValue='""', timestampFormat=TIMES).csv(path)


def rows_are_lines(spark: SparkSession, path: str) -> bool:
    """Whether every line holds one whole row, so that tasks can start at any line.

    Quotes come in pairs, so a line with an odd number of them starts or ends text that
    holds a line break.  Blank lines count too: a line-wise reader would skip them.
    """
    lines = spark.read.text(path, lineSep=TEXT_AS_IS["lineSep"])
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.filter((F.col("value").contains('"') & (quotes % 2 == 1)) | ~F.col("value").rlike("[^\\x00-\\x20]")).isEmpty()


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a header CSV folder as text, then convert each column by name.

    Columns missing from the files come back as nulls; unknown extra
    columns are ignored.  Bad text becomes null (``try_cast``).
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = spark.read.options(**TEXT_AS_IS, multiLine=not rows_are_lines(spark, path), nullValue=NO_VALUE, emptyValue="").csv(path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
