"""Size thresholds, read from the Spark configuration.

Each one selects between two execution strategies that produce the same result, so changing it
affects only speed and memory usage.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key with at most this many rows is cheaper to sort in one task than to split into slices.
MIN_SLICE_ROWS = Setting("spark.matchform.minSliceRows", 65_536)
# A join key that matches more rows than this is salted in proportion to the excess.
MAX_UNSALTED_MATCHES = Setting("spark.matchform.maxUnsaltedMatches", 32)
# Stored table lookups use a scan filter for up to this many keys, and a join above that.
MAX_LISTED_KEYS = Setting("spark.matchform.maxListedKeys", 500)
# A batch above this many matches is applied in bulk if also large relative to its feature store.
BULK_ROWS = Setting("spark.matchform.bulkRows", 4_096)
# Up to this many unpacked files are discovered by directory listing; more use an index table.
MAX_LISTED_FILES = Setting("spark.matchform.maxListedFiles", 100_000)
# A raw file larger than this many bytes is read in chunks of this size.
FILE_PIECE_BYTES = Setting("spark.matchform.filePieceBytes", 8 * 2**20)
# Target number of training rows held in memory per task.
BLOCK_ROWS = Setting("spark.matchform.blockRows", 250_000)
# Target bytes of binned rows that each boosting task aggregates locally before sending results.
SHARD_BYTES = Setting("spark.matchform.shardBytes", 128 * 2**20)
# A kernel fit on more than twice this many rows is warm-started from a sample of this size.
WARMUP_ROWS = Setting("spark.matchform.rehearsalRows", 2**17)
# Above this many divisions, those that fit in one task are solved locally during training.
SHARED_DIVISIONS = Setting("spark.matchform.sharedDivisions", 2_048)


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
