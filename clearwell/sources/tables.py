"""Reading the source tables, and writing stage outputs and reports.

Every source table is one Parquet data set ``<base>/<name>.parquet``.
Readers return lazy DataFrames, so filters and column selections written
later in a job reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One source table of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Named access to the source tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.base, name)


def read_sql(spark: SparkSession, base: str, query: str, **parameters) -> DataFrame:
    """The rows of a query text over the source tables of ``base``.

    ``{invoices}`` in the text stands for that table, ``:from_date`` for the parameter ``from_date``. Parameters
    are passed as values and never become part of the text.
    """
    names = {name for _, name, _, _ in Formatter().parse(query) if name}
    return spark.sql(query, parameters, **{name: table(spark, base, name) for name in names})


def date_slices(start: _dt.date, end: _dt.date, n: int) -> list[tuple[_dt.date, _dt.date]]:
    """``[start, end)`` in ``n`` slices of equally many whole days; the last one takes the remainder too."""
    days = (end - start).days // n
    cuts = [start + _dt.timedelta(days * k) for k in range(n)]
    return list(zip(cuts, [*cuts[1:], end]))


def read_csv(spark: SparkSession, path: str, schema=None, encoding: str = "UTF-8", drop_malformed: bool = False) -> DataFrame:
    """A header CSV file or folder; text columns unless a schema is given.

    ``cp1256`` and other legacy encodings need
    ``spark.sql.legacy.javaCharsets=true`` in the session.
    """
    reader = spark.read.option("header", True).option("encoding", encoding)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_many(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Union of several files of one kind by column name, keeping duplicates."""
    if fmt == "parquet":
        return spark.read.option("mergeSchema", True).parquet(*paths)
    frames = [spark.read.format(fmt).option("header", True).load(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write a stage as Parquet partitioned by ``partition_by``.

    ``mode='overwrite'`` replaces only the partitions present in ``df``
    (dynamic partition overwrite), so rerunning an account or a period
    replaces that slice and leaves every other partition as it was;
    ``mode='append'`` adds rows.
    """
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_report(df: DataFrame, folder: str, name: str, run_date: _dt.date | None = None, headers: dict[str, str] | None = None) -> str:
    """Write a dated CSV report, optionally renaming columns to display headers.

    An existing report of the same name and date is an error, never replaced.
    """
    run_date = run_date or _dt.date.today()
    if headers:
        df = df.select([F.col(c).alias(headers.get(c, c)) for c in df.columns])
    path = f"{folder.rstrip('/')}/{name}_{run_date.isoformat()}"
    df.coalesce(1).write.option("header", True).csv(path)
    return path
