"""An audit trail of finished loads: one row per load, never changed afterwards."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricestar.plans.load import METRICS, LoadReport

HISTORY_SCHEMA = T.StructType([
    T.StructField("load_no", T.LongType()), T.StructField("files", T.ArrayType(T.StringType())),
    *[T.StructField(m, T.LongType()) for m in METRICS],
    T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType())])


class LoadHistory:
    """The history of one warehouse, kept as a Parquet folder."""

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        spark.createDataFrame([], HISTORY_SCHEMA).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)

    def run(self, load: Callable[[], LoadReport], file_names: DataFrame) -> LoadReport:
        """Run a load and append its row.  A load that fails raises its error and leaves no row.

        ``file_names`` has one column, the file of each row of the batch.
        """
        started = datetime.now(timezone.utc)
        report = load()
        ended = datetime.now(timezone.utc)
        number = (self.read().agg(F.max("load_no")).first()[0] or 0) + 1
        files = file_names.agg(F.array_sort(F.collect_set(file_names.columns[0])).alias("files"))
        row = files.select(F.lit(number).alias("load_no"), "files", *[F.lit(report.metrics.get(m, 0)).alias(m) for m in METRICS],
                           F.lit(started).alias("started_at"), F.lit(ended).alias("ended_at"))
        row.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA]).write.mode("append").parquet(self.path)
        return report
