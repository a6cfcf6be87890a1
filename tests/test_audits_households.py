import pytest

from classlens.plans import audits, audits_sql, households, households_sql
from classlens.sources.tables import load_tables

from conftest import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


CASES = [
    (audits.source_key_audit, audits_sql.SOURCE_KEY_AUDIT_SQL),
    (audits.reference_integrity_audit, audits_sql.REFERENCE_INTEGRITY_AUDIT_SQL),
    (audits.duplicate_submissions, audits_sql.DUPLICATE_SUBMISSIONS_SQL),
    (audits.deduplicated_submissions, audits_sql.SUBMISSIONS_DEDUP_SQL),
    (households.parent_child_links, households_sql.PARENT_CHILD_LINKS_SQL),
    (households.shared_phone_groups, households_sql.SHARED_PHONE_GROUPS_SQL),
    (households.parent_linked_students, households_sql.PARENT_LINKED_STUDENTS_SQL),
    (households.household_groups, households_sql.HOUSEHOLD_GROUPS_SQL.replace("{excluded}", "'00000000000'")),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(tables, odd_tables, duck_sf001, duck_odd, fn, sql):
    assert_same_rows(fn(tables), duck_sf001, sql)
    assert_same_rows(fn(odd_tables), duck_odd, sql)


def test_schema_mismatch_is_rejected(spark, tmp_path):
    from classlens.sources.tables import SchemaMismatch, read_table
    spark.createDataFrame([(1, "x")], "user_id string, school_id string").write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "users")


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return groups


def test_households_equal_brute_force_components(odd_tables):
    users = odd_tables.users.select("user_id", "role", "phone", "phone_reg").collect()
    bad = {None, "", "00000000000"}
    students = [u for u in users if u.role == 0]
    parents = [u for u in users if u.role == 3]
    nodes = [u.user_id for u in students + parents]
    by_phone = {}
    for s in students:
        if s.phone not in bad:
            by_phone.setdefault(s.phone, []).append(s.user_id)
    edges = []
    for ids in by_phone.values():
        edges += [(ids[0], other) for other in ids[1:]]
    for p in parents:
        if p.phone_reg not in bad:
            edges += [(p.user_id, s) for s in by_phone.get(p.phone_reg, [])]
    expected = set()
    for members in _components(nodes, edges).values():
        if len(members) >= 2:
            expected |= {(n, min(members), len(members)) for n in members}
    got = set(rows_of_spark(households.household_groups(odd_tables)))
    assert got == expected
    assert expected


def test_dedup_copy_reports_counts(spark, odd_tables, tmp_path):
    report = audits.write_deduplicated_submissions(spark, odd_tables, str(tmp_path / "clean"))
    assert report.rows_read == odd_tables.submissions.count()
    assert report.rows_written == odd_tables.submissions.distinct().count() < report.rows_read
