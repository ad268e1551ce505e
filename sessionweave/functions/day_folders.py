"""Helpers for the ``year=YYYY/month=MM/day=DD`` partition layout, for single paths and path columns."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FOLDER_GLOB = "year=*/month=*/day=*"

_DAY_FOLDER = "year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})"


def day_folder(day: date) -> str:
    """Return the partition path for a date, relative to the table root."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def parse_day_folder(partition_path: str) -> date | None:
    """Parse the date from a relative partition path. Return None unless it is a valid, zero-padded date."""
    match = re.fullmatch(_DAY_FOLDER, partition_path)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def day_partition_columns(day: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a date column."""
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": F.lpad(F.month(day).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
    }


def day_folder_column(day: Column) -> Column:
    """Return the relative partition path for each date in a column."""
    parts = [
        F.concat(F.lit(f"{name}="), value)
        for name, value in day_partition_columns(day).items()
    ]
    return F.concat_ws("/", *parts)


def partition_relative_path(path: Column) -> Column:
    """Return the last four path segments: the partition path and file name for a file in a date partition."""
    return F.substring_index(path, "/", -4)


def folder_date(path: Column) -> Column:
    """Parse the partition date from a file's parent directory. Return null unless it is a valid, zero-padded date."""
    rel_path = partition_relative_path(path)
    iso_date = F.concat_ws(
        "-",
        F.substring(rel_path, 6, 4),
        F.substring(rel_path, 17, 2),
        F.substring(rel_path, 24, 2),
    )
    return F.when(
        rel_path.rlike(rf"\A(?!year=0000){_DAY_FOLDER}/"), iso_date.try_cast("date")
    )
