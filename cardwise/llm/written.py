"""Intermediate tables kept as compressed files for a while."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cardwise.session import shared_dir


class Written:
    """A table written once to a new folder beside the checkpoints, and read back as ``rows``."""

    def __init__(self, table: DataFrame):
        self._spark = table.sparkSession
        self._folder = f"{shared_dir(self._spark)}/table-{uuid.uuid4().hex}"
        table.write.parquet(self._folder)
        self.rows = self._spark.read.schema(table.schema).parquet(self._folder)

    def remove(self) -> None:
        """Delete the folder, once nothing that reads ``rows`` is still to run."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
