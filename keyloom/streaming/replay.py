"""Replay stored tables through a streaming job for backfills and test runs."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.session import session_for_input_size
from keyloom.sources.files import Folder
from keyloom.sources.scratch import ScratchDirectory
from keyloom.sources.tables import estimate_size_bytes, stream_table
from keyloom.sources.text import stream_lines
from keyloom.streaming.job import StreamJob


class TableReplayer:
    """Range-partitions tables on an ordering column and moves partitions into a watched directory.

    All tables use the same boundaries. These default to quantiles; alternatively, ``cuts`` gives
    the inclusive upper bound of every partition except the last. The tables must have the same
    columns and are written to shared files, so each partition arrives for all tables at once. With
    ``as_text``, the ``line`` column of a single table is written as text files. Use as a context
    manager to clean up the temporary files.
    """

    def __init__(
        self,
        tables: Sequence[DataFrame],
        order_col: str,
        parts: int = 3,
        as_text: bool = False,
        cuts: Sequence[int] | None = None,
    ):
        self.parts = range(parts if cuts is None else len(cuts) + 1)
        self._scratch = ScratchDirectory(tables[0].sparkSession, "replay")
        self._waiting = Folder(tables[0].sparkSession, self._scratch.path("waiting"))
        self.inbox = Folder(
            tables[0].sparkSession, self._scratch.path("inbox")
        ).create()

        tagged = (
            table.withColumn("_table", F.lit(index))
            for index, table in enumerate(tables)
        )
        combined = functools.reduce(DataFrame.unionByName, tagged)
        if cuts is None and parts > 1:
            cuts = combined.approxQuantile(
                order_col, [part / parts for part in self.parts[1:]], 0.01
            )
        partition_id = sum(
            ((F.col(order_col) > bound).cast("int") for bound in cuts or ()),
            start=F.lit(0),
        )
        writer = combined.select(
            "line" if as_text else "*", partition_id.alias("part")
        ).write
        self.session = session_for_input_size(
            combined.sparkSession, estimate_size_bytes(combined)
        )
        if as_text:
            writer.partitionBy("part").text(self._waiting.path, lineSep="\r\n")
            self.sources = [stream_lines(self.session, self.inbox.path)]
        else:
            writer.partitionBy("part").parquet(self._waiting.path)
            stream = stream_table(self.session, self.inbox.path, combined.schema)
            self.sources = [
                stream.filter(F.col("_table") == index).drop("_table")
                for index in range(len(tables))
            ]

    def __enter__(self) -> TableReplayer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.__exit__(*exc_info)

    def deliver(self, part: int) -> bool:
        """Make one partition visible to the sources and return whether it contains any rows."""
        partition_dir = self._waiting / f"part={part}"
        if has_rows := partition_dir.exists():
            partition_dir.move_to(self.inbox / str(part))
        return has_rows

    def feed(self, job: StreamJob, parts: Iterable[int] | None = None) -> DataFrame:
        """Run the job to completion with one partition per batch and return its result."""
        deliveries = map(self.deliver, self.parts if parts is None else parts)
        deliver_next = functools.partial(any, deliveries)
        deliver_next()
        job.start(*self.sources, after_batch=deliver_next).awaitTermination()
        return job.result()
