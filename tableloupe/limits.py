"""Size thresholds for choosing between a direct plan and a partitioned one. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting that can be overridden through ``key`` in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum measured size of per-group statistics to broadcast.
BROADCAST_BYTES = Limit("spark.tableloupe.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of distinct values per group to sort in a single task.
TASK_ROWS = Limit("spark.tableloupe.taskRows", 500_000)

# Larger CSV files are split into blocks of roughly this size and read by multiple tasks.
CSV_BLOCK_BYTES = Limit("spark.tableloupe.csvBlockBytes", 8 * 1024 * 1024)

# Bytes of training text per shard of a language model's context counts.
CONTEXT_SHARD_BYTES = Limit("spark.tableloupe.contextShardBytes", 4 * 1024 * 1024)
