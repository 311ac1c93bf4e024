"""Streaming intake of statement files: validate, quarantine, upsert latest per company-year.

Two streaming queries read the same incoming folder:

* the *quarantine* query appends every invalid data line, with its reason, to
  a Parquet file sink (exactly once through the sink's commit log);
* the *statements* query keeps, in checkpointed state, the best statement of
  each (company_id, fiscal_year) -- latest ``filed_at``, ties to the smallest
  (file_name, line_no) -- and in update mode writes the keys changed by each
  micro-batch under ``updates/batch_id=<n>``.  A replayed batch rewrites the
  same folder with the same rows, so restarts neither lose nor repeat lines.

The result table is the last written row of every key (``read_result``).
Neither output depends on how files are grouped into micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import EXTRACT_SCHEMA, STATEMENT_COLUMNS
from ..sources import extract

RESULT_COLUMNS = [*STATEMENT_COLUMNS, "file_name", "line_no"]


def statement_priority() -> Column:
    """Smallest first: latest filing, then the smallest (file_name, line_no)."""
    return F.struct((-F.unix_micros(F.col("filed_at"))).alias("a"),
                    F.col("file_name").alias("b"), F.col("line_no").alias("c"))


@dataclass
class IntakePaths:
    incoming: str      # folder receiving the statement files (Parquet: file_name, line_no, line)
    output: str        # result folder: quarantine/ and updates/
    checkpoint: str    # checkpoint folder of the two queries

    @property
    def quarantine(self) -> str:
        return f"{self.output.rstrip('/')}/quarantine"

    @property
    def updates(self) -> str:
        return f"{self.output.rstrip('/')}/updates"


def _write_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_intake(spark: SparkSession, paths: IntakePaths, files_per_batch: int = 1,
                 available_now: bool = True, processing_time: str | None = None,
                 bytes_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start the quarantine and statements queries; returns both handles.

    A micro-batch takes ``files_per_batch`` files or, if it is given, about
    ``bytes_per_batch`` bytes of them: every batch costs some seconds, so many
    small files are better taken by size.
    """
    limit = (("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else
             ("maxFilesPerTrigger", files_per_batch))
    lines = spark.readStream.schema(EXTRACT_SCHEMA).option(*limit).parquet(paths.incoming)
    judged = extract.judge_lines(lines)

    def trig(w):
        if available_now:
            return w.trigger(availableNow=True)
        return w.trigger(processingTime=processing_time or "10 seconds")

    quarantine = trig(extract.quarantined_lines(judged).writeStream
                      .format("parquet").outputMode("append")
                      .option("path", paths.quarantine)
                      .option("checkpointLocation", f"{paths.checkpoint}/quarantine")).start()
    valid = extract.valid_statements(judged)
    best = valid.groupBy("company_id", "fiscal_year").agg(
        F.min_by(F.struct(*[F.col(c) for c in RESULT_COLUMNS]), statement_priority()).alias("r")
    ).select("r.*")
    statements = trig(best.writeStream.outputMode("update")
                      .foreachBatch(_write_updates(paths.updates))
                      .option("checkpointLocation", f"{paths.checkpoint}/statements")).start()
    return [quarantine, statements]


def run_until_caught_up(spark: SparkSession, paths: IntakePaths, files_per_batch: int = 1,
                        bytes_per_batch: int | None = None) -> None:
    """Process every file present now, then stop (an incremental batch run)."""
    queries = start_intake(spark, paths, files_per_batch, available_now=True, bytes_per_batch=bytes_per_batch)
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_result(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    """The upserted table: one row per company-year, the last update written for it."""
    updates = spark.read.parquet(paths.updates)
    row = F.struct(*[F.col(c) for c in RESULT_COLUMNS])
    return updates.groupBy("company_id", "fiscal_year").agg(
        F.max_by(row, "batch_id").alias("r")).select("r.*").select(*RESULT_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine).select("file_name", "line_no", "line", "reason")
