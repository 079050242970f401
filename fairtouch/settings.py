"""Size thresholds set through Spark configuration. They affect execution strategy, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per slice when splitting a hot key.
MIN_SLICE_ROWS = Setting("spark.fairtouch.minSliceRows", 10_000)

# Target rows per task for stages that sort or aggregate by key.
TASK_ROWS = Setting("spark.fairtouch.taskRows", 250_000)

# Maximum measured size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.fairtouch.broadcastBytes", 32 * 2**20)

# Distributed contraction of a link graph continues until at most this many edges remain.
MAX_LOCAL_EDGES = Setting("spark.fairtouch.localEdges", 500_000)

# Maximum distinct transitions for solving a Markov chain in memory. Larger chains are distributed.
MAX_LOCAL_TRANSITIONS = Setting("spark.fairtouch.localMoves", 2_000_000)

# Maximum states for solving an in-memory chain as a dense matrix. Larger chains use iteration.
MAX_DENSE_STATES = Setting("spark.fairtouch.denseStates", 2_000)

# Bucket count for tables used for key lookups during loads. Applied when a table is first written.
KEY_BUCKETS = Setting("spark.fairtouch.keyBuckets", 16)

# Files appended by loads are compacted periodically while their average size is below this.
SMALL_FILE_BYTES = Setting("spark.fairtouch.smallFileBytes", 16 * 2**20)
