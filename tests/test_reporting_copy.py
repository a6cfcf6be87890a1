from conftest import assert_same_rows

from classlens.plans import activity, activity_sql, households, reporting_copy
from classlens.sources.schemas import SOURCE_SCHEMAS
from classlens.sources.tables import load_tables, tables_from_frames


def made_up(spark, **rows):
    """Source tables that hold only the given rows, made up for the test."""
    return tables_from_frames({n: spark.createDataFrame(rows.get(n, []), s) for n, s in SOURCE_SCHEMAS.items()})


def test_rows_set_aside_take_their_dependants_along(spark, tmp_path):
    tables = made_up(
        spark,
        schools=[(1, "A", 1, 1, 1)] * 2,
        users=[(u, s, 0, 1, 0, None, None, None, None, None) for u, s in ((1, 1), (2, 9), (3, None))],
        classes=[(1, 1, 1), (2, 1, 9)],
        class_members=[(1, 1), (1, 1), (2, 1), (3, 2), (None, 1)],
        assignments=[(1, 1, 1, None, 5, 0), (2, 2, 2, 7, 5, 0)],
        submissions=[(1, 1, 1, 5, 0, 0), (1, 2, 1, 5, 0, 0), (None, None, 1, 5, 0, 0)],
        activations=[(3, 5, "web"), (4, 5, "web")],
    )
    got = {tuple(r) for r in reporting_copy.write_reporting_copy(spark, tables, str(tmp_path / "copy")).collect()}
    assert got == {
        ("schools", 2, 1, 0, 1), ("homeworks", 0, 0, 0, 0), ("users", 3, 0, 1, 2), ("classes", 2, 0, 1, 1),
        ("class_members", 5, 1, 2, 2), ("assignments", 2, 0, 1, 1), ("submissions", 3, 0, 1, 2), ("activations", 2, 0, 1, 1),
    }
    aside = spark.read.parquet(str(tmp_path / "copy/set_aside/assignments.parquet")).collect()
    assert [r.failed for r in aside] == [["creator_id", "class_id", "homework_id"]]


def test_a_copy_of_the_copy_keeps_every_row(spark, odd, tmp_path):
    first = reporting_copy.run_reporting_copy(spark, odd, str(tmp_path / "one")).collect()
    again = reporting_copy.run_reporting_copy(spark, str(tmp_path / "one"), str(tmp_path / "two")).collect()
    assert sum(r.repeats for r in first) > 0 and sum(r.set_aside for r in first) > 0
    assert all(r.rows_read == r.repeats + r.set_aside + r.kept for r in first)
    assert [(r.table_name, r.kept, 0, 0, r.kept) for r in first] == [tuple(r) for r in again]


def test_households_chain_through_users_with_several_numbers(spark):
    phones = {
        1: ("a", None, None), 2: ("b", "a", ""), 3: (None, "c", "b"), 4: ("x", "c", "c"),
        5: ("00000000000", "", None), 6: ("00000000000", "A", None), 7: ("d", "d", None), 8: (None, None, "e"), 9: ("e", "f", None),
    }
    tables = made_up(spark, users=[(u, 1, 0, 1, 0, *p, None, None) for u, p in phones.items()])
    got = {tuple(r) for r in households.household_groups_by_any_phone(tables).collect()}
    assert got == {(u, 1, 4, 4) for u in (1, 2, 3, 4)} | {(u, 8, 2, 2) for u in (8, 9)}


def test_content_used_together(spark, odd, duck_odd, sf001, duck_sf001):
    for folder, duck in ((odd, duck_odd), (sf001, duck_sf001)):
        assert_same_rows(activity.content_used_together(load_tables(spark, folder)), duck, activity_sql.CONTENT_USED_TOGETHER_SQL)
