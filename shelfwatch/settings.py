"""Size thresholds for selecting execution strategies. They affect how a result is computed, never the result itself."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer session setting with a default."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a lookup table to broadcast.
BROADCAST_BYTES = IntSetting("spark.shelfwatch.broadcastBytes", 64 << 20)

# Below this input size per core, shuffles are cheap and a scan may have fewer splits than there are cores.
SMALL_INPUT_BYTES_PER_CORE = IntSetting(
    "spark.shelfwatch.smallInputBytesPerCore", 32 << 20
)

# Up to this input size, one task could sort all distinct values, so median computation skips skew detection.
MEDIAN_UNCHECKED_BYTES = IntSetting("spark.shelfwatch.median.uncheckedBytes", 256 << 20)

# Groups with more distinct values count as skewed: median candidates are narrowed in parallel before a single-task sort.
MEDIAN_GROUP_VALUES = IntSetting("spark.shelfwatch.median.groupValues", 2_000_000)

# Groups with more raw rows than this are split into segments before a window function is applied.
WINDOW_GROUP_ROWS = IntSetting("spark.shelfwatch.window.groupRows", 500_000)

# Target number of raw rows per task for sorting or grouping.
TASK_ROWS = IntSetting("spark.shelfwatch.taskRows", 500_000)

# Up to this input size, one task could group all rows, so sampling for row count and hot keys is skipped.
GATHER_UNCHECKED_BYTES = IntSetting("spark.shelfwatch.gather.uncheckedBytes", 16 << 20)

# Size of the chunk of rows a task buffers to combine duplicates and pack them for a shuffle.
CHUNK_BYTES = IntSetting("spark.shelfwatch.copies.chunkBytes", 64 << 20)

# Maximum number of blocks per chunk, so that each block has enough rows to compress well.
CHUNK_BLOCKS = IntSetting("spark.shelfwatch.copies.chunkBlocks", 512)

# Number of hash buckets for a new snapshot or offer table. Existing tables keep their original bucket count.
TABLE_BUCKETS = IntSetting("spark.shelfwatch.table.buckets", 8)

# If the current partitioning averages at least this many rows per file, compaction is not worth a shuffle.
TABLE_FILE_ROWS = IntSetting("spark.shelfwatch.table.fileRows", 50_000)

# Price documents with more products than this are split into slices and enriched in parallel.
SLICE_PRODUCTS = IntSetting("spark.shelfwatch.feed.sliceProducts", 5_000)

# Archived CSV files larger than this are read line by line, in parallel across Spark's input splits.
WHOLE_FILE_BYTES = IntSetting("spark.shelfwatch.archive.wholeFileBytes", 16 << 20)
