"""Stage tables: external Parquet tables at a location, plus versioned tables.

A plain stage table is replaced as a whole on each run. A versioned table keeps
one folder per version (`version=<n>`); a version counts only once its write
has committed, so readers never see a half-written version and a failed run
leaves the current version as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docweave.session import any_file, list_dirs, path_exists

# Stages hold the same texts several times over; this takes about half the space of Spark's default.
COMPRESSION = "zstd"
_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def _check_name(name: str) -> str:
    if not _SAFE_NAME.match(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


def create_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Create an external Parquet table at `location` unless it already exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_check_name(name)} ({cols}) USING parquet LOCATION '{location}'"
    )


def overwrite_table(df: DataFrame, location: str, name: str | None = None) -> None:
    """Replace the rows and the schema of the stage table at `location`.

    With a name, the table is also registered (as an external table) in the
    session catalog. `df` must not read from `location` itself.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", location).option("compression", COMPRESSION)
    if name:
        writer.saveAsTable(_check_name(name))
    else:
        writer.save()


def append_missing(df: DataFrame, location: str, key: str) -> DataFrame:
    """Append the rows whose `key` is not stored at `location` yet; return the table.

    Whatever a failed run left there, the next run adds just what is missing.
    """
    spark = df.sparkSession
    if has_data(spark, location):
        stored = spark.read.schema(df.schema).parquet(location).select(key)
        df = df.join(stored, key, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(location, compression=COMPRESSION)
    return spark.read.parquet(location)


def read_table(spark: SparkSession, location_or_name: str) -> DataFrame:
    """Read a stage table by catalog name or by location."""
    if _SAFE_NAME.match(location_or_name) and spark.catalog.tableExists(location_or_name):
        return spark.table(location_or_name)
    return spark.read.parquet(location_or_name)


def has_data(spark: SparkSession, location: str) -> bool:
    """True when data files are stored at `location`, also those of a run that failed while committing."""
    return any_file(spark, f"{location.rstrip('/')}/part-*")


def table_exists(spark: SparkSession, location: str) -> bool:
    """True when a committed Parquet table is stored at `location`."""
    return path_exists(spark, f"{location.rstrip('/')}/_SUCCESS")


def committed_versions(spark: SparkSession, location: str) -> list[int]:
    """Committed versions of the versioned table at `location`, ascending."""
    found = []
    for d in list_dirs(spark, location):
        m = re.fullmatch(r"version=(\d+)", d)
        if m and table_exists(spark, version_location(location, int(m.group(1)))):
            found.append(int(m.group(1)))
    return sorted(found)


def version_location(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/version={version}"


def latest_version(spark: SparkSession, location: str) -> int | None:
    versions = committed_versions(spark, location)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, location: str, version: int | None = None) -> DataFrame:
    """Read one committed version (the latest by default) of a versioned table."""
    if version is None:
        version = latest_version(spark, location)
        if version is None:
            raise FileNotFoundError(f"no committed version at {location}")
    return spark.read.parquet(version_location(location, version))


def write_version(df: DataFrame, location: str, version: int) -> str:
    """Write `df` as version `version`; rewriting the same version gives the same table."""
    target = version_location(location, version)
    df.write.mode("overwrite").format("parquet").save(target)
    return target
