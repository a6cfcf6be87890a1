"""Plain SQL statements of the audits, used to cross-check the Spark plans in DuckDB."""

from classlens.sources.schemas import TABLE_KEYS

_KEYED = """SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT({k}) AS BIGINT) AS null_keys,
       CAST(COUNT({k}) - COUNT(DISTINCT {k}) AS BIGINT) AS duplicate_keys,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) AS exact_repeats
FROM {t}"""

_KEYLESS = """SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(NULL AS BIGINT) AS null_keys, CAST(NULL AS BIGINT) AS duplicate_keys,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) AS exact_repeats
FROM {t}"""

SOURCE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    (_KEYED if k else _KEYLESS).format(t=t, k=k) for t, k in TABLE_KEYS.items()
)

_REFERENCE = """SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT(x.{cc}) AS BIGINT) AS null_refs,
       CAST(COUNT(CASE WHEN x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
                  THEN 1 END) AS BIGINT) AS orphan_refs,
       CAST(COUNT(DISTINCT CASE WHEN x.{cc} IS NOT NULL
                                 AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
                            THEN x.{cc} END) AS BIGINT) AS orphan_values
FROM {c} x"""

REFERENCE_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    _REFERENCE.format(c=c, cc=cc, p=p, pc=pc)
    for c, cc, p, pc in [
        ("users", "school_id", "schools", "school_id"),
        ("classes", "school_id", "schools", "school_id"),
        ("class_members", "user_id", "users", "user_id"),
        ("assignments", "creator_id", "users", "user_id"),
        ("submissions", "student_id", "users", "user_id"),
        ("activations", "user_id", "users", "user_id"),
        ("class_members", "class_id", "classes", "class_id"),
        ("assignments", "class_id", "classes", "class_id"),
        ("assignments", "homework_id", "homeworks", "homework_id"),
        ("submissions", "assignment_id", "assignments", "assignment_id"),
        ("schools", "province_id", "areas", "area_id"),
        ("schools", "city_id", "areas", "area_id"),
        ("schools", "county_id", "areas", "area_id"),
    ]
)

DUPLICATE_SUBMISSIONS_SQL = """
SELECT student_id, assignment_id, is_uploaded, upload_ms, is_checked, check_ms, COUNT(*) AS copies
FROM submissions
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

SUBMISSIONS_DEDUP_SQL = """
SELECT DISTINCT student_id, assignment_id, is_uploaded, upload_ms, is_checked, check_ms FROM submissions
"""
