"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from troylake.runtime.files import Location
from troylake.runtime.sizing import fits_broadcast, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="troylake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


class Scratch:
    """A uniquely named scratch directory under the checkpoint directory.

    When used as a context manager, it deletes the directory on exit. Otherwise the directory is
    kept so that its results can be read later.
    """

    def __init__(self, spark: SparkSession):
        self.name = f"troylake_{uuid.uuid4().hex}"
        self.folder = get_checkpoint_dir(spark) / self.name

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, with truncated lineage and a known size."""
        path = str(self.folder / uuid.uuid4().hex)
        df.write.parquet(path)
        return self.folder.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        fs, path = self.folder.hadoop()
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory that outlives the call, and read it back."""
    return Scratch(df.sparkSession).materialize(df)


def materialize_for_join(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize ``df`` for an accurate size estimate, unless it can already be broadcast.

    Spark estimates an aggregate to be as large as its input. Writing it out gives the actual size,
    which often avoids shuffling the other side of the join. Jobs pass their own ``scratch``.
    """
    if fits_broadcast(df):
        return df
    return (scratch or Scratch(df.sparkSession)).materialize(df)
