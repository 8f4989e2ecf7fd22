"""Reports as comma-separated text for people: one file, its records in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The saved layout of the asset summary; the first column is unnamed.
SUMMARY_HEADER = ",Start,Mean,Std,Skew,Kurt,Sharpe Ratio,ASSET_CLASS,FUTURES"


def plain_number(value: Column, digits: int = 4) -> Column:
    """A number rounded to ``digits`` places, without exponent or needless zeros: 0.034, 12.0, 0.0; null and NaN are empty."""
    # Adding zero turns -0.0 into 0.0.
    text = F.format_string(f"%.{digits}f", F.round(value, digits) + F.lit(0.0))
    return F.when(value.isNull() | F.isnan(value), "").otherwise(F.regexp_replace(text, f"0{{1,{digits - 1}}}$", ""))


def quoted(value: Column) -> Column:
    """Text as it is, in double quotes only if it holds a comma, a double quote or a line break; null is empty."""
    inner = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(F.regexp_like(value, F.lit('[,"\r\n]')), inner).otherwise(value), F.lit(""))


def summary_records(summary: DataFrame, order: list[Column]) -> DataFrame:
    """The asset summary as numbered records, header first: ``line_no`` from 1 and ``line``.

    A record starts with the contract's position by code.  Numbering takes one task,
    which reads one short row per contract.
    """
    place = F.row_number().over(Window.orderBy("asset")) - 1
    numbers = [plain_number(F.col(c)) for c in ("mean", "std", "skew", "kurt", "sharpe_ratio")]
    start = F.coalesce(F.date_format("start", "yyyy-MM-dd"), F.lit(""))
    line = F.concat_ws(",", place.cast("string"), start, *numbers, quoted(F.col("asset_class")), quoted(F.col("futures")))
    records = summary.withColumn("line", line).select((F.row_number().over(Window.orderBy(*order)) + 1).cast("long").alias("line_no"), "line")
    header = summary.sparkSession.createDataFrame([(1, SUMMARY_HEADER)], "line_no long, line string")
    return header.unionByName(records)


def write_text_file(records: DataFrame, folder: str) -> None:
    """Write the ``line`` of every record, by ``line_no``, as the one UTF-8 text file in the new ``folder``."""
    records.repartition(1).sortWithinPartitions("line_no").select("line").write.text(folder)
