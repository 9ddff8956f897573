import os
import tempfile


def write_tables(spark, tables: dict) -> str:
    """Write small test tables as ``<folder>/<name>.parquet`` and return the folder."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
