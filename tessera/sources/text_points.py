"""Uploaded ``lat;lon`` text lines as points, every line kept with a verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional decimal point, optional
# exponent.  Decimal commas, NaN, Infinity and words do not match.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIM = r"^[ \t\r]+|[ \t\r]+$"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files under ``path`` with their file and line number.

    Line numbers come from the position within each file, so each file is
    read whole by one task (``wholetext``) and split on executors.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.regexp_replace("value", "\n$", "").alias("value")
    )
    lines = files.select("source_file", F.posexplode(F.split("value", "\n")).alias("_pos", "line"))
    return lines.select("source_file", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def parse_point_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add latitude, longitude and reject_reason to raw ``lat;lon`` lines.

    A leading byte-order mark is removed, fields split on ';' and trimmed
    of spaces, tabs and carriage returns; fields after the second are
    ignored.  reject_reason is 'missing_field', 'not_a_number' or
    'out_of_range' (first that applies), null for an accepted line.
    """
    body = F.regexp_replace(F.col(line_col), "^\ufeff", "")
    parts = F.split(body, ";")
    f1 = F.regexp_replace(F.coalesce(F.try_element_at(parts, F.lit(1)), F.lit("")), _TRIM, "")
    f2 = F.regexp_replace(F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")), _TRIM, "")
    t = lines.withColumns({"_f1": f1, "_f2": f2, "_nf": F.size(parts)})
    lat = F.col("_f1").try_cast("double")
    lon = F.col("_f2").try_cast("double")
    reason = (
        F.when((F.col("_nf") < 2) | (F.col("_f1") == "") | (F.col("_f2") == ""), F.lit("missing_field"))
        .when(~F.col("_f1").rlike(NUMBER) | ~F.col("_f2").rlike(NUMBER), F.lit("not_a_number"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
    )
    t = t.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return t.withColumns(
        {"latitude": F.when(ok, lat), "longitude": F.when(ok, lon)}
    ).drop("_f1", "_f2", "_nf")


def read_text_points(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``lat;lon`` text files as (source_file, line_no, latitude,
    longitude, reject_reason): every line kept, bad ones with a reason."""
    parsed = parse_point_lines(read_text_lines(spark, path))
    return parsed.select("source_file", "line_no", "latitude", "longitude", "reject_reason")
