"""Bucketed tables, shuffled once at write time so that joins on the bucket keys avoid a shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotlens.sources.filesystem import Folder
from slotlens.sources.stored import VersionLog

_TABLE_KIND = "bucketed"


def write_bucketed(
    location: str, keys: Sequence[str], num_buckets: int, **tables: DataFrame
) -> None:
    """Atomically replace the `tables` at `location`, each bucketed and sorted by `keys` into `num_buckets` files."""
    version_log = _versions(next(iter(tables.values())).sparkSession, location)
    version_dir = version_log.new_folder()
    for name, df in tables.items():
        path = version_log.path(f"{version_dir}/{name}")
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(_get_catalog_table_name(path), "parquet", path=path)
    schemas = {name: df.schema.toNullable().toDDL() for name, df in tables.items()}
    version_log.publish(
        version_dir, _TABLE_KIND, keys=list(keys), buckets=num_buckets, schemas=schemas
    )


def read_bucketed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a bucketed table, registering it if needed because Spark only gets bucketing metadata from the catalog."""
    version_log = _versions(spark, location)
    metadata = version_log.latest()
    if metadata["kind"] != _TABLE_KIND:
        raise TypeError(
            f"{location} holds a {metadata['kind']} result, not {_TABLE_KIND} tables"
        )
    path = version_log.path(f"{metadata['folder']}/{name}")
    keys = ", ".join(metadata["keys"])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_get_catalog_table_name(path)} ({metadata['schemas'][name]}) USING parquet "
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata['buckets']} BUCKETS LOCATION {{path}}",
        path=path,
    )
    return spark.table(_get_catalog_table_name(path))


def _versions(spark: SparkSession, location: str) -> VersionLog:
    """Open the version log by its fully qualified URI, since the catalog resolves relative paths against the warehouse."""
    return VersionLog(spark, Folder(spark, str(location)).uri())


def _get_catalog_table_name(path: str) -> str:
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
