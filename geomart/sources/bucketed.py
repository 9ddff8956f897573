"""Versioned tables whose rows are stored in buckets of a key's hash.

Tables with the same number of buckets join and group on their keys without a
shuffle: each task reads the same bucket of every table. The key and the number of
buckets stand in the commit record, so a later session declares the table again from
its files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomart.sources.tables import TableStore, _new_version


class BucketedStore(TableStore):
    """A :class:`TableStore` of Parquet tables in ``buckets`` buckets, by default as many as a shuffle has partitions.

    One key value is always in one bucket: store rows that are unique by key, or nearly so.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        super().__init__(spark, root)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _declared_name(self, name: str, path: str) -> str:
        return f"{name}_{path.rsplit('v=', 1)[1].replace('-', '_')}"

    def write(self, name: str, df: DataFrame, key: str | None = None) -> str:
        """Store ``df`` in buckets of ``key``, by default its first column."""
        key, version = key or df.columns[0], _new_version()
        path = f"{self.root}/{name}/v={version}"
        (df.write.format("parquet").bucketBy(self.buckets, key).sortBy(key).option("path", path)
         .mode("errorifexists").saveAsTable(self._declared_name(name, path)))
        self._commit(name, version, path, key, self.buckets)
        return path

    def read(self, name: str, schema=None) -> DataFrame:
        newest = self._newest(name)
        if newest is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        path = newest["caminho"]
        declared = self._declared_name(name, path)
        if not self.spark.catalog.tableExists(declared):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in (schema or self.spark.read.parquet(path).schema))
            key, location = newest["chave"], path.replace("'", "\\'")
            self.spark.sql(f"create table `{declared}` ({columns}) using parquet "
                           f"clustered by (`{key}`) sorted by (`{key}`) into {newest['baldes']} buckets location '{location}'")
        return self.spark.table(declared)
