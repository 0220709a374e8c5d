"""Size limits that control partitioning and parallelism. Set them like any other Spark option."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer read from the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum rows per group processed by a single task. Larger groups are split into blocks.
MAX_GROUP_ROWS = Setting("spark.metrolag.maxGroupRows", 1_000_000)

# Maximum network size (nodes plus edges) for in-memory search within a task. Larger networks use join-based search.
MAX_NETWORK_SIZE = Setting("spark.metrolag.maxNetworkSize", 250_000)

# Approximate number of nodes and edges visited per search task. Networks with more requests get more tasks.
SEARCH_SHARD_WORK = Setting("spark.metrolag.searchShardWork", 10_000_000)

# A join-based search that has not converged after this many hops fails instead of returning its routes.
MAX_SEARCH_HOPS = Setting("spark.metrolag.maxSearchHops", 100_000)

# Number of models fitted concurrently in an experiment or grid search.
CONCURRENT_FITS = Setting("spark.metrolag.concurrentFits", 10)

# Training rows per partition. The partition count is capped at the fit's share of the cores, and a fit that
# would get only two partitions uses one.
FIT_PARTITION_ROWS = Setting("spark.metrolag.fitPartitionRows", 400_000)

# Number of hash bucket directories in a per-segment export. Reading one segment scans a single bucket.
SEGMENT_BUCKETS = Setting("spark.metrolag.segmentBuckets", 16)

# Number of bucket directories for a new stream's stations or segments. Each batch rewrites the buckets it affects.
STREAM_BUCKETS = Setting("spark.metrolag.streamBuckets", 16)

# Number of grouping keys for each day's segments in a new incident stream. A task holds one key's readings at a time.
INCIDENT_BUCKETS = Setting("spark.metrolag.incidentBuckets", 128)

# Maximum rows per CSV file. Fields may contain line breaks, so files are not splittable and each is read by one task.
MAX_CSV_ROWS = Setting("spark.metrolag.maxCsvRows", 500_000)
