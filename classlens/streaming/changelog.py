"""A replay-safe sink for streaming aggregates: one folder of partial results per micro-batch.

Counts, sums and extremes of a batch can be put together with those of any other, so a batch is aggregated by
itself and nothing has to be kept in memory from one to the next, however many keys there are. The sink writes
the batch's rows to ``<target>/batch=<id>`` with overwrite, so a batch replayed after a failure replaces its own
folder and never adds a second copy. The current table groups the rows of all batches once more. Late rows
simply add to their key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classlens.operators.dealing import dealt
from classlens.sources.schemas import SUBMISSIONS


def submissions_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Submissions read as a stream from a folder of Parquet files (or one file), in file order."""
    reader = spark.readStream.schema(SUBMISSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern that only this name matches: it may be a file


def write_batch(df: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Write the batch's rows and return them as written."""
    path = f"{target.rstrip('/')}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged(spark: SparkSession, target: str, keys: Sequence[str], *values: Column) -> DataFrame:
    """The current ``values`` of every key, aggregates of the columns that the batches wrote."""
    return dealt(spark.read.parquet(target), *keys).groupBy(*keys).agg(*values)


def run_to_end(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    target: str,
    checkpoint: str,
    extra: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop. Restarting with the same checkpoint resumes
    after the last committed batch. ``by`` are the stream's columns among those that ``aggregate`` groups by."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        written = write_batch(aggregate(dealt(batch, *by)), batch_id, target)
        if extra is not None:
            extra(written, batch_id)  # the batch itself would be computed again

    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
