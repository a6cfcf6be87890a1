"""Line deduplication with levelled sorted runs of line hashes.

A run holds, sorted by line hash, how many documents have the line and which is the last of them.
Each batch of lines adds its own run; as soon as a level has FAN_IN runs they are merged into one
run of the next level. How many documents have a line is known only after the last batch, so lines that
repeat are found by one join of all lines with the runs at the end. The lines to keep are those that
the join does not match; as few lines repeat, the plan carries the matched ones.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case. Short
keys never repeat. Everything is made of DataFrame operations. Odd input: null and empty texts
have one empty line. Rows that share an id count as one document and must have the same text. An
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.operators.heavy_keys import HEAVY_SHARE, join_spread
from classlens.sources.workspace import fresh_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FAN_IN = 2
KEY = ["hash_a", "hash_b"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    key = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The runs of all lines seen so far, as Parquet tables in a folder of their own."""

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN):
        self.spark, self.fan_in = spark, fan_in
        self.folder, self.written = fresh_path(spark, "line-runs"), 0
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (``KEY`` and ``doc``) of documents that no earlier batch had."""
        run = lines.select(*KEY, "doc").distinct().groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("last_doc"))
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        run.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._put(merged, level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self, min_documents: int) -> DataFrame:
        """``KEY, docs, last_doc`` of the lines found in so many documents."""
        live = [path for level in self.levels for path in level]
        return self._merged(live).where(F.col("docs") >= min_documents)


def _matched(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The lines that ``repeated`` has. Those of a very common line are dealt over many tasks."""
    path = fresh_path(lines.sparkSession, "repeated-lines")
    repeated.write.parquet(path)
    repeated = lines.sparkSession.read.schema(repeated.schema).parquet(path)
    # Each line counts once per document, so at most 1 / HEAVY_SHARE lines are this common.
    common = repeated.where(F.col("docs") >= F.lit(HEAVY_SHARE * lines.count())).select("hash_a")
    found = repeated.withColumnRenamed("hash_b", "found_b")
    return join_spread(lines, found, "hash_a", common, "doc", "inner").where("hash_b = found_b")


def _without(lines: Column, places: Column) -> Column:
    """The text of ``lines`` but for those at ``places``, in time that grows with the number of lines."""
    def joined(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: F.get(all_lines, place)), "\n")
    # Passing the lines through a function of one element splits the text once, not once per line.
    return F.transform(F.array(lines), joined)[0]


def drop_repeated_lines(
    df: DataFrame, id_col: str = "doc_id", min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """``df`` without the lines that many documents have, but for the last document (by id) of each.

    Adds ``n_lines``, the number of lines before, and ``n_dropped``.
    """
    spark = df.sparkSession
    keyed = df.select(F.col(id_col).alias("doc"), F.posexplode(text_lines(F.col("text"))).alias("place", "line"))
    keyed = keyed.where(F.length("line") >= min_chars).withColumn("line", line_key(F.col("line")))
    keyed = keyed.where(F.length("line") >= min_chars).select(
        "doc", "place", F.xxhash64("line").alias("hash_a"), F.xxhash64(F.lit(1), "line").alias("hash_b"),
        F.pmod(F.xxhash64("doc"), F.lit(batches)).alias("batch"),
    )
    path = fresh_path(spark, "line-keys")
    keyed.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc {0}, place int, hash_a long, hash_b long, batch int".format(df.schema[id_col].dataType.simpleString())).parquet(path)
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))

    matched = _matched(lines, runs.repeated(min_documents)).where("doc <> last_doc")
    drops = matched.groupBy("doc").agg(F.collect_set("place").alias("_drops")).withColumnRenamed("doc", "_doc")
    all_lines = text_lines(F.col("text"))
    return (
        df.drop("n_lines", "n_dropped")
        .join(drops, F.col(id_col) == F.col("_doc"), "left")
        .withColumn("n_lines", F.size(all_lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_drops"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("n_dropped") > 0, _without(all_lines, F.col("_drops"))).otherwise(F.col("text")))
        .drop("_doc", "_drops")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has and loses, and the checksum of what stays."""
    out = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
