import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from classlens.functions.timerange import local_date
from classlens.plans.churn import assignment_use, churn_risk, platform_use, school_months
from classlens.sources.tables import load_tables

from conftest import sf_dir

TZ = "Asia/Shanghai"
USE = "school_id long, day date, users long, uses long"


def _made_up(spark, months):
    """Made-up use: each school has one use on the 10th of the months of 2015 and 2016 named (1 to 24)."""
    rows = [(s, date(2015 + (m - 1) // 12, (m - 1) % 12 + 1, 10), 1, 1) for s, own in months.items() for m in own]
    return spark.createDataFrame(rows, USE)


def test_outcomes_of_months(spark):
    # Schools 10 to 19 give the platform its usual months; nobody is seen in month 4 but one school: a holiday.
    always = {s: [1, 2, 3, 5, 6, 7, 8] for s in range(10, 20)}
    use = _made_up(spark, always | {1: [1, 2], 2: [1, 3, 4, 7], 3: [2, 8]})
    got = {(r.school_id, r.period): r.stopped for r in school_months(use, date(2015, 9, 1)).collect()}
    # Months 1, 2, 3 with 4, 5, 6, 7 and 8 are periods 1 to 7.
    assert {k[1]: v for k, v in got.items() if k[0] == 1} == {1: 0, 2: 1, 3: 1}
    assert {k[1]: v for k, v in got.items() if k[0] == 2} == {1: 0, 2: 0, 3: 1, 4: 0, 6: None, 7: None}
    assert {k[1]: v for k, v in got.items() if k[0] == 3} == {2: 1, 3: 1, 7: None}
    assert {k[1]: v for k, v in got.items() if k[0] == 10} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: None, 7: None}


def test_without_schools_that_stopped(spark):
    rows = churn_risk(_made_up(spark, {1: range(1, 9), 2: range(1, 9)}), date(2015, 9, 1)).collect()
    assert [r.school_id for r in sorted(rows)] == [1, 2]
    assert all(r.risk == r.base_rate == pytest.approx(0.5 / 13) for r in rows)
    assert churn_risk(spark.createDataFrame([], USE), date(2015, 9, 1)).collect() == []


def test_platform_schools_get_a_risk(spark, odd):
    use = platform_use(load_tables(spark, odd), TZ)
    rows = churn_risk(use, date(2016, 12, 1)).collect()
    assert rows and all(0 <= r.risk <= 1 for r in rows)
    assert len({r.school_id for r in rows}) == len(rows)


def test_beats_the_constant_rate_on_later_months(spark):
    use = assignment_use(spark.read.parquet(f"{sf_dir('sf0.1')}/partner_assignments.parquet"), TZ).cache()
    scored = []
    for first, end in ((date(2016, 5, 1), date(2016, 7, 1)), (date(2016, 10, 1), date(2016, 12, 1)), (date(2016, 11, 1), date(2017, 1, 1))):
        seen = use.where(F.col("day").between(first, end - timedelta(days=1))).select("school_id").distinct()
        rows = churn_risk(use, first).join(seen.withColumn("seen", F.lit(True)), "school_id", "left").collect()
        scored += [(r.risk, r.base_rate, r.seen is None) for r in rows]

    def loss(at):
        return -sum(math.log(r[at] if r[2] else 1 - r[at]) for r in scored) / len(scored)

    gone, stayed = ([r[0] for r in scored if r[2] == kind] for kind in (True, False))
    above = sum((g > s) + (g == s) / 2 for g in gone for s in stayed) / (len(gone) * len(stayed))
    print(f"{len(scored)} schools, {len(gone)} gone, loss {loss(0):.3f} against {loss(1):.3f}, AUC {above:.3f}")
    assert len(gone) > 50
    assert loss(0) < 0.85 * loss(1) and above > 0.8
