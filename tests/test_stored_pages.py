import pytest
from pyspark.sql import functions as F

from classlens.operators.paging import page
from classlens.operators.stored_pages import store_sorted, stored_page


@pytest.fixture(scope="module")
def report(spark):
    """Made-up rows with nulls and many ties."""
    return spark.range(5_000).select("id", F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(40))).alias("n"))


@pytest.mark.parametrize("descending", [False, True])
def test_stored_pages_equal_sorted_ones(spark, report, tmp_path, descending):
    path = str(tmp_path / "report")
    store_sorted(report, path, "n", ["id"], descending, part_rows=300)
    for number, size in ((1, 50), (37, 50), (2, 1_700), (100, 50), (101, 50), (1, 6_000)):
        expected = page(report, "n", ["id"], descending, number, size).orderBy("position").collect()
        assert stored_page(spark, path, number, size).collect() == expected


def test_a_deep_page_reads_the_parts_that_hold_it(spark, report, tmp_path):
    path = str(tmp_path / "report")
    store_sorted(report, path, "id", ["id"], part_rows=300)
    assert len(spark.read.parquet(f"{path}/rows").inputFiles()) > 10
    rows = stored_page(spark, path, 90, 50)
    assert rows.select(F.input_file_name()).distinct().count() <= 2
    filters = rows._jdf.queryExecution().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "__part" in filters


def test_empty_report_and_wrong_arguments(spark, report, tmp_path):
    path = str(tmp_path / "empty")
    store_sorted(report.limit(0), path, "n", ["id"])
    page_of_none = stored_page(spark, path)
    assert page_of_none.columns == ["id", "n", "position"] and page_of_none.collect() == []
    with pytest.raises(ValueError):
        store_sorted(report, str(tmp_path / "x"), "missing", ["id"])
    with pytest.raises(ValueError):
        stored_page(spark, path, 0)
