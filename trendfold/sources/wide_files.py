"""Wide return files: a header of contract codes, then one line per day with a return for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendfold.functions.dates import strict_iso_date

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parsed_lines(files: DataFrame) -> DataFrame:
    """Data lines of ``files`` (``file_id``, ``line_no``, ``line``) with their header's codes, fields, date and fault.

    The line with the least number is the header.  ``reason`` is null for lines that
    are accepted, ``bad_date`` for one whose date fails validation, and
    ``field_count`` for one with more or fewer fields than the header.
    """
    headers = files.groupBy("file_id").agg(F.min(F.struct("line_no", "line")).alias("header"))
    lines = files.distinct().join(headers, "file_id").where(F.col("line_no") > F.col("header.line_no"))
    split = lines.select(
        "file_id", "line_no", "line",
        F.split("header.line", ",", -1).alias("codes"),
        F.split("line", ",", -1).alias("fields"),
    ).withColumn("date", strict_iso_date(F.get("fields", F.lit(0))))
    reason = F.when(F.col("date").isNull(), F.lit("bad_date")).when(F.size("codes") != F.size("fields"), F.lit("field_count"))
    return split.withColumn("reason", reason)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines with a fault: file, line number, text and reason."""
    return lines.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def long_returns(lines: DataFrame) -> DataFrame:
    """One row per contract and date of the accepted lines.

    Where several lines cover them, the latest file wins, then the latest line, then
    the larger return.  A field that is no finite number is a null return.
    """
    pairs = F.explode(F.slice(F.arrays_zip(F.col("codes").alias("asset"), F.col("fields").alias("field")), 2, F.greatest(F.size("codes") - 1, F.lit(0))))
    cells = lines.where(F.col("reason").isNull()).select("file_id", "line_no", "date", pairs.alias("cell"))
    number = F.when(F.regexp_like("cell.field", F.lit(NUMBER)), F.col("cell.field").try_cast("double"))
    finite = F.when(F.abs(number) < float("inf"), number)
    best = cells.groupBy(F.col("cell.asset").alias("asset"), "date").agg(F.max(F.struct("file_id", "line_no", finite.alias("ret"))).alias("best"))
    return best.select("asset", "date", "best.ret")
