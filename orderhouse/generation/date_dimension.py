"""Date dimension generation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import integer_divide
from orderhouse.generation.standard_values import FIRST_DAY, LAST_ORDER_DAY

# Weeks are seven-day buckets within a year. With this offset, week 2 starts on 5 January.
WEEK_SHIFT = 2


def build_date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day of the standard years, extended to the latest year in `date_col`.

    `day_key` and `month_no` are one-based day and month indices starting in January 1970.
    """
    last_year = F.greatest(F.year(F.max(date_col)), F.lit(LAST_ORDER_DAY.year))
    year, day = F.col("year"), F.col("day")
    days = F.expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))")
    return (
        df.agg(last_year.alias("last_year"))
        .select(F.explode(F.sequence(F.lit(FIRST_DAY.year), "last_year")).alias("year"))
        .withColumn("day", F.explode(days))
        .select(
            (F.unix_date(day) + 1).cast("bigint").alias("day_key"),
            day.cast("string").alias("iso_text"),
            year.alias("year_no"),
            (12 * (year - 1970) + F.month(day)).alias("month_no"),
            (integer_divide(F.dayofyear(day) + WEEK_SHIFT, 7) + 1)
            .cast("int")
            .alias("week_no"),
            F.dayofmonth(day).alias("day_no"),
        )
    )
