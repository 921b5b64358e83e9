"""A job's output folder, which holds named tables and reports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchform.sources import filesystem
from matchform.sources.scratch import scratch_path

# These options preserve whitespace, quotes, newlines and empty strings in a CSV round trip.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Outputs:
    """Job output writer. Each write overwrites any previous result and reads the new one back."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Outputs":
        """Create a writer for `folder`, defaulting to scratch space."""
        return cls(spark, folder or scratch_path(spark, "outputs"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Outputs":
        return Outputs(self.spark, self.path(name))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table of any size. Only output from an earlier run may be overwritten."""
        path = self.path(name)
        marker_path = self.path(f".{name}.matchform")
        if not filesystem.exists(self.spark, marker_path):
            if filesystem.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} exists and is not a result of an earlier run."
                )
            filesystem.make_folder(self.spark, marker_path)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv_report(self, name: str, df: DataFrame, *order_by: str) -> DataFrame:
        """Write a small summary to `<name>.csv`, with a header and sorted by `order_by`."""
        writer = (
            df.repartition(1)
            .sortWithinPartitions(*order_by)
            .write.options(**_LOSSLESS_CSV_OPTIONS)
        )
        reader = self.spark.read.schema(df.schema).options(
            **_LOSSLESS_CSV_OPTIONS, nullValue="\0"
        )
        return reader.csv(self._single_file(f"{name}.csv", writer.csv))

    def json_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small summary to `<name>.json` as UTF-8 JSON Lines."""
        path = self._single_file(f"{name}.json", df.repartition(1).write.json)
        return self.spark.read.schema(df.schema).json(path)

    def _single_file(self, name: str, write_folder: Callable[[str], None]) -> str:
        staging_dir = scratch_path(self.spark, "report")
        write_folder(staging_dir)
        (part_file,) = (
            entry
            for entry in filesystem.list_child_names(self.spark, staging_dir)
            if entry.startswith("part-")
        )
        filesystem.copy_file(self.spark, f"{staging_dir}/{part_file}", self.path(name))
        return self.path(name)
