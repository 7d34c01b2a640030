"""Incremental streaming updates to the published marts, as an alternative to daily rebuilds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.jobs.incremental import (
    MONTH_KEY,
    MartSet,
    added_up,
    to_checksummed_totals,
)
from troylake.jobs.mart_tables import VALUATION_INDEX
from troylake.operators.joins import union_all
from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import FEED_KINDS, QUOTES, SERIES, FeedKind
from troylake.streaming.job import StreamJob, merge_idempotently


class LiveValuationJob(StreamJob):
    """Merges a quote stream and an observation stream into ``marts``.

    Batches are aggregated to monthly totals per source, so driver data can arrive arbitrarily later
    than the matching prices. The instruments affected by a batch are then rescored from their
    totals, which updates their history and removes months that no longer qualify.
    """

    def __init__(self, folder: Location, marts: MartSet):
        super().__init__(folder)
        self.marts = marts

    def prepare(self, quotes_df: DataFrame, observations_df: DataFrame) -> DataFrame:
        return union_all(
            to_checksummed_totals(df, kind).withColumn("kind", F.lit(kind.name))
            for kind, df in ((QUOTES, quotes_df), (SERIES, observations_df))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_totals(totals_df: DataFrame, kind: FeedKind) -> None:
            updates_df = totals_df.where(F.col("kind") == kind.name).drop("kind")
            merge_idempotently(
                self.marts.totals[kind], updates_df, MONTH_KEY, batch_id, added_up
            )

        self.marts.leave_snapshots()
        with Scratch(self.spark) as scratch:
            totals_df = scratch.materialize(
                added_up(batch_df.groupBy("kind", *MONTH_KEY))
            )
            run_concurrently(
                self.spark,
                *(partial(merge_totals, totals_df, kind) for kind in FEED_KINDS)
            )
            self.marts.refresh([totals_df], scratch)

    def read(self) -> DataFrame:
        return self.marts.read(VALUATION_INDEX)
