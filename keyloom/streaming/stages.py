"""Feed the backlog of an ordered log into a stream in stages of bounded size.

An order-sensitive stream cannot split its backlog by file, because any file may contain the next
record. Instead, the backlog is sorted once and ingested in ``seq`` ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import UnsafeOutputError
from keyloom.functions.integers import truncating_div
from keyloom.operators.windows import SlicedWindow, row_count
from keyloom.sources.files import Folder
from keyloom.sources.ledger import MetadataLog
from keyloom.sources.scratch import materialize
from keyloom.sources.versions import AppendTable, PartitionedTable
from keyloom.streaming.job import CHECKPOINT_DIR, ChainedQuery, StreamJob


class _StageSize(NamedTuple):
    """The stage size of a backlog, persisted up front so a restarted job uses the same splits."""

    stage_records: int = 0


class _StageProgress(NamedTuple):
    finished: int = 0


class StagedStream(StreamJob):
    """Ingest available records in ``seq`` order, in stages of at most ``stage_records``.

    Records are deduplicated within each backlog. A stage starts only after the previous one has
    been processed downstream and recorded in ``progress``. A restarted job resumes the interrupted
    stage, and a new stage size takes effect from the next backlog.
    """

    output_mode = "append"
    progress_schema = "stage int, last_seq bigint, records bigint"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        schema: str,
        stage_records: int,
        upstream: StreamJob | None = None,
    ):
        if stage_records < 1:
            raise ValueError("a stage must have room for a record")
        super().__init__(
            AppendTable(spark, f"{state_dir}/log", schema), state_dir, upstream
        )
        self.backlog = PartitionedTable(
            spark, f"{state_dir}/backlog", f"{schema}, part bigint"
        )
        self.progress = AppendTable(
            spark, f"{state_dir}/progress", self.progress_schema, ["stage"]
        )
        self._size = _StageSize(stage_records)
        self._stages = MetadataLog(spark, f"{state_dir}/stages", _StageProgress())

    def chain(self, *sources: DataFrame) -> list[ChainedQuery]:
        _open_stage_size_log(self.spark, self.state).record(0, self._size)
        return super().chain(*sources)

    def transform(self, log_df: DataFrame) -> DataFrame:
        return log_df.select(*self.output.schema.names)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Deduplicate records and add ``place``, their 1-based row number in ``seq`` order."""
        window = SlicedWindow.fit(df, [], ["seq"])
        return window.scan(df, {"place": row_count()}, distinct=True)

    def figures(self, stage: int) -> Mapping[str, int]:
        """Return extra metric columns for ``progress``. Called once a stage is fully processed."""
        return {}

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        stage_size = (
            _open_stage_size_log(self.spark, self.state)
            .record(batch_id, self._size)
            .stage_records
        )
        if self.backlog.last() < batch_id:
            ordered_df = self.in_order(materialize(batch_df, "backlog", self.spark))
            partition_id = truncating_div(F.col("place") - 1, stage_size)
            self.backlog.append(ordered_df.withColumn("part", partition_id), batch_id)
        stage_offset = self._stages.before(batch_id).finished
        last_stage = stage_offset + math.ceil(
            self.backlog.batch(batch_id).count() / stage_size
        )
        for stage in range(max(stage_offset, self.progress.last()) + 1, last_stage + 1):
            self._run_stage(
                stage, self.backlog.part(batch_id, stage - stage_offset - 1)
            )
        self._stages.record(batch_id, _StageProgress(last_stage))

    def _run_stage(self, stage: int, stage_df: DataFrame) -> None:
        written_df = self.output.append(stage_df, stage)
        self.wait_for_downstream()
        progress_df = written_df.agg(
            F.lit(stage).alias("stage"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("records"),
            *(F.lit(value).alias(name) for name, value in self.figures(stage).items()),
        )
        self.progress.append(progress_df, stage)


def get_staged_upstream(
    spark: SparkSession, state_dir: str, schema: str, stage_records: int
) -> StagedStream | None:
    """Return a single-log job's staged ``upstream`` if staging is requested or already in use.

    Staging is part of the job's checkpoint, so it cannot be enabled for a job started without it.
    """
    staging_dir = f"{state_dir}/staged"
    initial_size = _open_stage_size_log(spark, staging_dir).get(0)
    if (
        stage_records
        and not initial_size
        and (Folder(spark, state_dir) / CHECKPOINT_DIR).exists()
    ):
        raise UnsafeOutputError(f"{state_dir} was begun without staging")
    stage_size = stage_records or (initial_size or _StageSize()).stage_records
    return StagedStream(spark, staging_dir, schema, stage_size) if stage_size else None


def _open_stage_size_log(
    spark: SparkSession, state_dir: str
) -> MetadataLog[_StageSize]:
    return MetadataLog(spark, f"{state_dir}/cuts", _StageSize())
