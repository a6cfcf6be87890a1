"""Plain SQL statements of the phone-link queries, used to cross-check the Spark plans in DuckDB.

``{excluded}`` is a SQL list of phone values that link nothing.
"""

PARENT_CHILD_LINKS_SQL = """
SELECT p.user_id AS parent_id, p.phone_reg,
       (SELECT COUNT(*) FROM users s WHERE s.role = 0 AND s.phone = p.phone_reg) AS candidates,
       (SELECT MIN(s.user_id) FROM users s WHERE s.role = 0 AND s.phone = p.phone_reg) AS child_id,
       (SELECT s.school_id FROM users s WHERE s.user_id =
          (SELECT MIN(s2.user_id) FROM users s2 WHERE s2.role = 0 AND s2.phone = p.phone_reg)) AS child_school_id
FROM users p
WHERE p.role = 3
"""

SHARED_PHONE_GROUPS_SQL = """
SELECT g.phone, g.students, g.schools,
       (SELECT COUNT(*) FROM users p WHERE p.role = 3 AND p.phone_reg = g.phone) AS parents
FROM (SELECT phone, COUNT(*) AS students, COUNT(DISTINCT school_id) AS schools
      FROM users WHERE role = 0 AND phone IS NOT NULL
      GROUP BY phone HAVING COUNT(*) >= 2) g
"""

PARENT_LINKED_STUDENTS_SQL = (
    "WITH links AS (" + PARENT_CHILD_LINKS_SQL + ")\n"
    """SELECT u.school_id, COUNT(*) AS students,
       COUNT(CASE WHEN u.user_id IN (SELECT child_id FROM links WHERE child_id IS NOT NULL) THEN 1 END) AS linked,
       (SELECT COUNT(*) FROM links l WHERE l.child_id IS NOT NULL AND l.child_school_id = u.school_id) AS parents
FROM users u
WHERE u.role = 0 AND u.school_id IS NOT NULL
GROUP BY u.school_id
"""
)

HOUSEHOLD_GROUPS_SQL = """
WITH nodes AS (
  SELECT user_id, phone AS v, 1 AS is_student FROM users WHERE role = 0
  UNION ALL
  SELECT user_id, phone_reg AS v, 0 AS is_student FROM users WHERE role = 3
), valid AS (
  SELECT * FROM nodes WHERE v IS NOT NULL AND v <> '' AND v NOT IN ({excluded})
), households AS (
  SELECT v, MIN(user_id) AS household_id, COUNT(*) AS size
  FROM valid GROUP BY v HAVING MAX(is_student) = 1 AND COUNT(*) >= 2
)
SELECT n.user_id, h.household_id, h.size FROM valid n JOIN households h ON h.v = n.v
"""
