"""Plain SQL statements of the school metrics, used to cross-check the Spark plans in DuckDB.

Placeholders: ``{lo}`` and ``{hi}`` are the range bounds in epoch ms; ``{province}``, ``{city}``
and ``{school}`` are SQL string literals or NULL.
"""

SCHOOLS_WITH_USERS_SQL = """
SELECT s.province_id, s.city_id, s.school_id
FROM schools s
WHERE s.school_id IN (SELECT school_id FROM users WHERE school_id IS NOT NULL)
"""

SCHOOL_ASSIGNMENTS_SQL = """
SELECT u.school_id,
       COUNT(DISTINCT a.creator_id) AS assigning_teachers,
       CAST(SUM(a.member_total) AS BIGINT) AS assigned_seats
FROM assignments a JOIN users u ON u.user_id = a.creator_id
WHERE a.created_ms BETWEEN {lo} AND {hi} AND u.school_id IS NOT NULL
GROUP BY u.school_id
"""

SCHOOL_SUBMISSIONS_SQL = """
SELECT u.school_id,
       COUNT(s.student_id) AS submissions,
       COUNT(DISTINCT s.student_id) AS submitting_students
FROM submissions s JOIN users u ON u.user_id = s.student_id
WHERE s.is_uploaded = 1 AND s.upload_ms BETWEEN {lo} AND {hi} AND u.school_id IS NOT NULL
GROUP BY u.school_id
"""


SCHOOL_PARENT_ACTIVATIONS_SQL = """
SELECT c.school_id, COUNT(*) AS parents_activated
FROM users p
JOIN (SELECT phone, school_id
      FROM (SELECT phone, school_id,
                   ROW_NUMBER() OVER (PARTITION BY phone ORDER BY user_id) AS rn
            FROM users WHERE role = 0 AND phone IS NOT NULL) ranked
      WHERE rn = 1) c ON c.phone = p.phone_reg
WHERE p.role = 3 AND p.status = 1 AND p.created_ms BETWEEN {lo} AND {hi} AND c.school_id IS NOT NULL
GROUP BY c.school_id
"""

SCHOOL_REGISTRATIONS_SQL = """
SELECT school_id, COUNT(*) AS registrations
FROM users
WHERE created_ms BETWEEN {lo} AND {hi} AND school_id IS NOT NULL
GROUP BY school_id
"""


SCHOOL_SEARCH_SQL = """
SELECT s.school_id, s.school_name, s.province_id, s.city_id
FROM schools s
WHERE ({province} IS NULL OR {province} IN ('', '0')
       OR s.province_id IN (SELECT area_id FROM areas
                            WHERE contains(lower(area_name), lower({province}))))
  AND ({city} IS NULL OR {city} IN ('', '0')
       OR s.city_id IN (SELECT area_id FROM areas
                        WHERE contains(lower(area_name), lower({city}))))
  AND ({school} IS NULL OR {school} IN ('', '0')
       OR coalesce(contains(lower(s.school_name), lower({school})), false))
"""


SCHOOL_UPLOAD_ACTIVITY_SQL = """
SELECT u.school_id,
       COUNT(CASE WHEN s.upload_ms BETWEEN {lo} AND {hi} THEN 1 END) AS submissions,
       COUNT(DISTINCT CASE WHEN s.upload_ms BETWEEN {lo} AND {hi} THEN s.student_id END) AS submitting_students,
       COUNT(CASE WHEN s.check_ms BETWEEN {lo} AND {hi} AND s.is_checked = 1 THEN 1 END) AS graded,
       COUNT(DISTINCT CASE WHEN s.check_ms BETWEEN {lo} AND {hi} AND s.is_checked = 1
                           THEN s.student_id END) AS graded_students,
       COUNT(CASE WHEN s.check_ms BETWEEN {lo} AND {hi} THEN 1 END) AS grading_rows
FROM submissions s JOIN users u ON u.user_id = s.student_id
WHERE s.is_uploaded = 1 AND u.school_id IS NOT NULL
  AND (s.upload_ms BETWEEN {lo} AND {hi} OR s.check_ms BETWEEN {lo} AND {hi})
GROUP BY u.school_id
"""
