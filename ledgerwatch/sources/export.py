"""Result exports: fully quoted CSV with NULL as an empty field, and JSON reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# What the reader puts for an empty field, so that it differs from an empty text.
NULL_MARK = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, every value in double quotes (inner quotes doubled), NULL as an empty field without quotes.

    Spark's CSV writer quotes NULL too, which makes it an empty text, so the lines
    are put together here.  Readers skip blank lines: rows of a single NULL column
    do not come back.
    """
    def quoted(value: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))

    line = F.concat_ws(",", *(F.coalesce(quoted(F.col(f"`{c}`").cast("string")), F.lit("")) for c in df.columns))
    header = F.lit(",".join('"' + c.replace('"', '""') + '"' for c in df.columns))
    # The low 33 bits number the rows of a partition, which becomes a file.
    is_first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    df.select(F.when(is_first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("line")).write.mode("overwrite").text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.range(1).select(header.alias("line")).write.mode("append").text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by ``write_csv`` back with its original column types."""
    text = (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARK).option("emptyValue", "")
            .schema(", ".join(f"`{f.name}` string" for f in schema.fields)).csv(path))
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
