"""Sources, runners and the per-batch commit log shared by the streams."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.session import path_exists
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import table_path


def stream_table(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table.  ``source`` is either a folder of Parquet
    files of that table, or the folder holding ``<table>.parquet``, which may
    be one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_exists(spark, table_path(source, table)):
        # As a pattern, the path may name a single file too.
        return reader.parquet(table_path(source, f"{{{table}}}"))
    return reader.parquet(source)


#: Settings of a stream whose state outgrows the executors' memory.  A checkpoint
#: begun with another store keeps that one.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available(writer: DataStreamWriter, checkpoint: str, settings: dict[str, str] | None = None) -> None:
    """Process everything available now, then stop.  ``settings`` hold for this
    stream alone, which takes its copy of the session's when it starts."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in settings or {}}
    try:
        for name, value in (settings or {}).items():
            conf.set(name, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The rows at ``path``, or None if nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class BatchLog:
    """Folders per micro-batch id and the log of completed batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def _commits(self) -> DataFrame | None:
        return read_or_none(self.spark, f"{self.root}/_commits", "batch_id long")

    def previous(self, batch_id: int) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()
        return None if row is None else row[0]

    def committed(self) -> list[int]:
        commits = self._commits()
        if commits is None:
            return []
        return sorted({r[0] for r in commits.distinct().collect()})

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{self.root}/_commits")

    def read_all(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """One output of every committed batch (below ``before`` if given)."""
        paths = [f"{self.folder(b)}/{name}" for b in self.committed() if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
