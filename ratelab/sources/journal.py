"""Crash-safe, in-place partition rewrites using a write-ahead journal.

Spark overwrites a partition by deleting its directory and then moving the new one in, so a crash in
between would lose it. New partitions are therefore first written to a journal, a hidden directory
in the table. Readers use that copy until the next writer completes the interrupted rewrite.
"""

import contextlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ratelab.sources import files
from ratelab.sources.files import Location, ScratchDirectory

log = logging.getLogger(__name__)

# A journal contains complete partitions and a marker file for each completed step.
PREFIX = "_journal-"
ROWS = "rows"
WRITTEN = "_WRITTEN"
APPLIED = "_APPLIED"


@dataclass(frozen=True)
class JournaledTable:
    """A single-writer table partitioned by ``by``, with files sorted by ``order``."""

    spark: SparkSession
    root: str
    schema: str
    by: tuple[str, ...]
    order: tuple[str, ...] = ()

    def unfinished(self) -> list[Location]:
        """Return the journals that are fully written but not yet fully applied."""
        table = Location(self.spark, self.root)
        journals = (table / name for name in table.names(f"{PREFIX}*"))
        return [
            journal
            for journal in journals
            if (journal / WRITTEN).exists() and not (journal / APPLIED).exists()
        ]

    def as_if_finished(self, df: DataFrame) -> DataFrame:
        """Overlay the partitions from pending journals on rows read from the table."""
        for journal in self.unfinished():
            journal_df = self._rows(journal)
            # One row per partition, so small enough to broadcast.
            partition_keys = broadcast(journal_df.select(*self.by).distinct())
            join_condition = [
                df[name].eqNullSafe(partition_keys[name]) for name in self.by
            ]
            unaffected_df = df.join(partition_keys, join_condition, "anti")
            df = unaffected_df.unionByName(journal_df, allowMissingColumns=True)
        return df

    def finish(self) -> None:
        """Replay pending journals. Every writer must call this before reading the table."""
        for journal in self.unfinished():
            log.warning("finishing the stopped rewrite in %s", journal.path)
            self._apply(journal)

    def rewrite(self, partitions_df: DataFrame) -> None:
        """Overwrite entire partitions with ``partitions_df``, which may itself read from them."""
        with self.rewriting(partitions_df):
            pass

    @contextlib.contextmanager
    def rewriting(self, partitions_df: DataFrame) -> Iterator[None]:
        """Run ``rewrite`` as a context manager whose body can still read the old files."""
        journal = ScratchDirectory(Location(self.spark, self.root), PREFIX)
        files.write(partitions_df, (journal.location / ROWS).path)
        (journal.location / WRITTEN).touch()
        yield
        self._apply(journal.location)
        journal.remove(WRITTEN)

    def _rows(self, journal: Location) -> DataFrame:
        return files.read(self.spark, self.schema, (journal / ROWS).path)

    def _apply(self, journal: Location) -> None:
        sorted_df = files.rebalance_for_sorted_write(
            self._rows(journal), self.by, self.order
        )
        files.replace_partitions(sorted_df, self.root, self.by, True)
        (journal / APPLIED).touch()
