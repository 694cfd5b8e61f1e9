"""Steps of loops kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rsvpflow.session import new_run_dir


def stored(frame: DataFrame) -> DataFrame:
    """The frame written to a new folder and read again, so that a lost executor costs one step.

    Unlike a checkpoint, the result carries no constraints of the plan behind it. In a loop those grow with
    every turn, until planning takes longer than the work.
    """
    path = new_run_dir(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


class Steps:
    """Stored steps of one computation, whose files go once its result no longer needs them."""

    def __init__(self, spark: SparkSession):
        self._folder = new_run_dir(spark, "steps")
        self._spark, self._made = spark, 0

    def stored(self, frame: DataFrame) -> DataFrame:
        """As `stored`, until the steps are removed."""
        self._made += 1
        path = f"{self._folder}/{self._made}"
        frame.write.parquet(path)
        return self._spark.read.parquet(path)

    def remove(self) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
