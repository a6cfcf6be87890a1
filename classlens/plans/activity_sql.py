"""Plain SQL statements of the engagement metrics, used to cross-check the Spark plans in DuckDB.

Placeholders: ``{lo}``, ``{hi}`` range bounds in epoch ms; ``{tz}`` zone name; ``{mlo}`` and
``{mend}`` the first ms of the first month and of the month after the last; ``{as_of}`` epoch ms.
Quantiles are written from their definition: the least value whose count of values at or below
it reaches p * n, compared in integers.
"""

TEACHER_USAGE_SUMMARY_SQL = """
WITH created AS (
  SELECT creator_id AS teacher_id, COUNT(*) AS assignments, COUNT(DISTINCT class_id) AS classes
  FROM assignments WHERE created_ms BETWEEN {lo} AND {hi} AND creator_id IS NOT NULL
  GROUP BY creator_id
), received AS (
  SELECT a.creator_id AS teacher_id,
         COUNT(CASE WHEN s.is_uploaded = 1 AND s.upload_ms BETWEEN {lo} AND {hi}
                     AND s.student_id IS NOT NULL THEN 1 END) AS submissions,
         COUNT(CASE WHEN s.is_checked = 1 AND s.check_ms BETWEEN {lo} AND {hi} THEN 1 END) AS graded,
         COUNT(DISTINCT CASE WHEN s.is_checked = 1 AND s.check_ms BETWEEN {lo} AND {hi}
                             THEN s.student_id END) AS graded_students
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE a.creator_id IS NOT NULL
  GROUP BY a.creator_id
), merged AS (
  SELECT COALESCE(c.teacher_id, r.teacher_id) AS teacher_id,
         COALESCE(c.assignments, 0) AS assignments, COALESCE(c.classes, 0) AS classes,
         COALESCE(r.submissions, 0) AS submissions, COALESCE(r.graded, 0) AS graded,
         COALESCE(r.graded_students, 0) AS graded_students
  FROM created c FULL OUTER JOIN received r ON r.teacher_id = c.teacher_id
)
SELECT m.teacher_id, u.school_id, m.assignments, m.classes, m.submissions, m.graded, m.graded_students
FROM merged m LEFT JOIN users u ON u.user_id = m.teacher_id
WHERE m.assignments <> 0 OR m.classes <> 0 OR m.submissions <> 0 OR m.graded <> 0 OR m.graded_students <> 0
"""

STUDENT_HOMEWORK_SUMMARY_SQL = """
WITH assigned AS (
  SELECT m.user_id AS student_id, COUNT(DISTINCT a.assignment_id) AS assigned
  FROM (SELECT DISTINCT user_id, class_id FROM class_members) m
  JOIN assignments a ON a.class_id = m.class_id
  WHERE a.created_ms BETWEEN {lo} AND {hi}
  GROUP BY m.user_id
), worked AS (
  SELECT student_id,
         COUNT(DISTINCT CASE WHEN is_uploaded = 1 AND upload_ms BETWEEN {lo} AND {hi} THEN assignment_id END) AS uploaded,
         COUNT(DISTINCT CASE WHEN is_checked = 1 AND check_ms BETWEEN {lo} AND {hi} THEN assignment_id END) AS graded
  FROM submissions GROUP BY student_id
)
SELECT u.user_id AS student_id, u.school_id,
       COALESCE(a.assigned, 0) AS assigned, COALESCE(w.uploaded, 0) AS uploaded, COALESCE(w.graded, 0) AS graded
FROM users u
LEFT JOIN assigned a ON a.student_id = u.user_id
LEFT JOIN worked w ON w.student_id = u.user_id
WHERE u.role = 0 AND (COALESCE(a.assigned, 0) <> 0 OR COALESCE(w.uploaded, 0) <> 0 OR COALESCE(w.graded, 0) <> 0)
"""

SCHOOL_USAGE_BY_GRADE_SQL = """
SELECT c.school_id, c.grade_id,
       COUNT(CASE WHEN s.is_uploaded = 1 AND s.upload_ms BETWEEN {lo} AND {hi} THEN 1 END) AS uploads,
       COUNT(DISTINCT CASE WHEN s.is_uploaded = 1 AND s.upload_ms BETWEEN {lo} AND {hi}
                           THEN s.student_id END) AS uploaders,
       COUNT(CASE WHEN s.is_checked = 1 AND s.check_ms BETWEEN {lo} AND {hi} THEN 1 END) AS graded
FROM submissions s
JOIN assignments a ON a.assignment_id = s.assignment_id
JOIN classes c ON c.class_id = a.class_id
GROUP BY c.school_id, c.grade_id
HAVING uploads <> 0 OR uploaders <> 0 OR graded <> 0
"""

SUBJECT_USAGE_SQL = """
WITH asg AS (
  SELECT a.assignment_id, a.creator_id, a.created_ms, u.subject_id
  FROM assignments a LEFT JOIN users u ON u.user_id = a.creator_id
), created AS (
  SELECT subject_id, COUNT(*) AS assignments, COUNT(DISTINCT creator_id) AS teachers
  FROM asg WHERE created_ms BETWEEN {lo} AND {hi} GROUP BY subject_id
), up AS (
  SELECT asg.subject_id, COUNT(*) AS uploads
  FROM submissions s JOIN asg ON asg.assignment_id = s.assignment_id
  WHERE s.is_uploaded = 1 AND s.upload_ms BETWEEN {lo} AND {hi}
  GROUP BY asg.subject_id
)
SELECT COALESCE(c.subject_id, up.subject_id) AS subject_id,
       COALESCE(c.assignments, 0) AS assignments, COALESCE(c.teachers, 0) AS teachers,
       COALESCE(up.uploads, 0) AS uploads
FROM created c FULL OUTER JOIN up ON up.subject_id IS NOT DISTINCT FROM c.subject_id
WHERE COALESCE(c.assignments, 0) <> 0 OR COALESCE(c.teachers, 0) <> 0 OR COALESCE(up.uploads, 0) <> 0
"""

STUDENT_ENGAGEMENT_FUNNEL_SQL = """
SELECT u.school_id, COUNT(*) AS registered,
       COUNT(CASE WHEN u.user_id IN (SELECT user_id FROM activations) THEN 1 END) AS activated,
       COUNT(CASE WHEN u.user_id IN (SELECT student_id FROM submissions WHERE is_uploaded = 1
                                                       AND student_id IS NOT NULL) THEN 1 END) AS uploaded,
       COUNT(CASE WHEN u.user_id IN (SELECT student_id FROM submissions WHERE is_checked = 1
                                                       AND student_id IS NOT NULL) THEN 1 END) AS graded
FROM users u
WHERE u.role = 0 AND u.school_id IS NOT NULL AND u.created_ms BETWEEN {lo} AND {hi}
GROUP BY u.school_id
"""

PLATFORM_CONTENT_USAGE_SQL = """
WITH hw AS (SELECT homework_id, platform_id FROM homeworks WHERE platform_id > 0),
asg AS (
  SELECT a.assignment_id, a.class_id, hw.platform_id
  FROM assignments a JOIN hw ON hw.homework_id = a.homework_id
  WHERE a.created_ms BETWEEN {lo} AND {hi}
)
SELECT p.platform_id, p.homeworks,
       (SELECT COUNT(*) FROM asg WHERE asg.platform_id = p.platform_id) AS assignments,
       (SELECT COUNT(DISTINCT class_id) FROM asg WHERE asg.platform_id = p.platform_id) AS classes,
       (SELECT COUNT(DISTINCT c.school_id) FROM asg JOIN classes c ON c.class_id = asg.class_id
         WHERE asg.platform_id = p.platform_id) AS schools,
       (SELECT COUNT(*) FROM submissions s JOIN asg ON asg.assignment_id = s.assignment_id
         WHERE asg.platform_id = p.platform_id AND s.is_uploaded = 1
           AND s.upload_ms BETWEEN {lo} AND {hi}) AS uploads
FROM (SELECT platform_id, COUNT(*) AS homeworks FROM hw GROUP BY platform_id) p
"""

ACTIVATION_BY_CLIENT_SQL = """
SELECT COALESCE(lower(regexp_replace(client, '^[\\s　]+|[\\s　]+$', '', 'g')), 'unknown') AS client,
       CAST(date_trunc('month', timezone('{tz}', to_timestamp(first_ms / 1000.0))) AS DATE) AS month,
       COUNT(DISTINCT user_id) AS users, COUNT(*) AS rows
FROM activations
WHERE first_ms >= {mlo} AND first_ms < {mend}
GROUP BY 1, 2
"""

TIME_TO_FIRST_UPLOAD_SQL = """
WITH st AS (
  SELECT user_id, school_id, created_ms FROM users
  WHERE role = 0 AND school_id IS NOT NULL AND created_ms BETWEEN {lo} AND {hi}
), fu AS (
  SELECT st.user_id, st.school_id,
         (SELECT MIN(s.upload_ms) FROM submissions s
           WHERE s.student_id = st.user_id AND s.is_uploaded = 1 AND s.upload_ms >= st.created_ms)
           - st.created_ms AS delay
  FROM st
), ranked AS (
  SELECT school_id, delay,
         COUNT(*) OVER (PARTITION BY school_id ORDER BY delay RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         COUNT(*) OVER (PARTITION BY school_id) AS n
  FROM fu WHERE delay IS NOT NULL
), med AS (
  SELECT school_id, MIN(delay) AS median_ms FROM ranked WHERE le * 2 >= n GROUP BY school_id
)
SELECT fu.school_id, COUNT(*) AS students, COUNT(delay) AS uploaded,
       COUNT(CASE WHEN delay <= 604800000 THEN 1 END) AS within_7_days,
       ANY_VALUE(med.median_ms) / 86400000.0 AS median_days
FROM fu LEFT JOIN med ON med.school_id = fu.school_id
GROUP BY fu.school_id
"""

ASSIGNMENT_COMPLETION_SQL = """
SELECT a.assignment_id, a.class_id, a.member_total,
       COUNT(CASE WHEN s.is_uploaded = 1 THEN 1 END) AS uploads,
       COUNT(DISTINCT CASE WHEN s.is_uploaded = 1 THEN s.student_id END) AS uploaders,
       COUNT(DISTINCT CASE WHEN s.is_checked = 1 THEN s.student_id END) AS graded_students,
       CASE WHEN a.member_total IS NULL OR a.member_total = 0 THEN NULL
            ELSE COUNT(DISTINCT CASE WHEN s.is_uploaded = 1 THEN s.student_id END) / a.member_total END AS completion
FROM assignments a LEFT JOIN submissions s ON s.assignment_id = a.assignment_id
WHERE a.created_ms BETWEEN {lo} AND {hi}
GROUP BY a.assignment_id, a.class_id, a.member_total
"""

CLASS_SUBMISSION_RATE_SQL = """
WITH members AS (
  SELECT DISTINCT m.user_id, m.class_id FROM class_members m
  JOIN users u ON u.user_id = m.user_id WHERE u.role = 0
), asg AS (
  SELECT assignment_id, class_id FROM assignments WHERE created_ms BETWEEN {lo} AND {hi}
), answered AS (
  SELECT a.class_id, COUNT(*) AS uploaded
  FROM (SELECT DISTINCT student_id, assignment_id FROM submissions WHERE is_uploaded = 1) p
  JOIN asg a ON a.assignment_id = p.assignment_id
  JOIN members m ON m.user_id = p.student_id AND m.class_id = a.class_id
  GROUP BY a.class_id
), base AS (
  SELECT c.class_id, c.school_id,
         (SELECT COUNT(*) FROM members m WHERE m.class_id = c.class_id) AS students,
         (SELECT COUNT(*) FROM asg WHERE asg.class_id = c.class_id) AS assignments,
         COALESCE((SELECT uploaded FROM answered WHERE answered.class_id = c.class_id), 0) AS uploaded
  FROM classes c
)
SELECT class_id, school_id, students, assignments, students * assignments AS expected, uploaded,
       CASE WHEN students * assignments = 0 THEN NULL ELSE uploaded / (students * assignments) END AS rate
FROM base WHERE assignments > 0
"""

GRADING_LATENCY_BY_TEACHER_SQL = """
WITH lat AS (
  SELECT a.creator_id AS teacher_id, s.check_ms - s.upload_ms AS v
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE s.is_uploaded = 1 AND s.is_checked = 1 AND s.upload_ms > 0
    AND s.check_ms BETWEEN {lo} AND {hi} AND s.check_ms >= s.upload_ms AND a.creator_id IS NOT NULL
), ranked AS (
  SELECT teacher_id, v,
         COUNT(*) OVER (PARTITION BY teacher_id ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         COUNT(*) OVER (PARTITION BY teacher_id) AS n
  FROM lat
)
SELECT teacher_id, ANY_VALUE(n) AS graded,
       MIN(CASE WHEN le * 2 >= n THEN v END) / 3600000.0 AS median_hours,
       MIN(CASE WHEN le * 10 >= n * 9 THEN v END) / 3600000.0 AS p90_hours
FROM ranked GROUP BY teacher_id
"""

GRADING_BACKLOG_SQL = """
SELECT a.creator_id AS teacher_id, COUNT(*) AS pending, COUNT(DISTINCT s.student_id) AS pending_students,
       MIN(s.upload_ms) AS oldest_upload_ms
FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
WHERE s.is_uploaded = 1 AND s.upload_ms > 0 AND s.upload_ms <= {as_of}
  AND NOT (COALESCE(s.is_checked = 1, false) AND s.check_ms IS NOT NULL AND s.check_ms <> 0
           AND s.check_ms <= {as_of})
  AND a.creator_id IS NOT NULL
GROUP BY a.creator_id
"""

DORMANT_SCHOOLS_SQL = """
SELECT s.school_id, s.province_id, s.city_id,
       (SELECT COUNT(*) FROM users u WHERE u.school_id = s.school_id) AS users,
       (SELECT MAX(x.upload_ms) FROM submissions x JOIN users u ON u.user_id = x.student_id
         WHERE u.school_id = s.school_id AND x.is_uploaded = 1 AND x.upload_ms > 0
           AND x.upload_ms <= {hi}) AS last_upload_ms
FROM schools s
WHERE s.school_id IN (SELECT school_id FROM users WHERE school_id IS NOT NULL)
  AND s.school_id NOT IN (SELECT u.school_id FROM submissions x JOIN users u ON u.user_id = x.student_id
                          WHERE x.is_uploaded = 1 AND x.upload_ms BETWEEN {lo} AND {hi}
                            AND u.school_id IS NOT NULL)
  AND s.school_id NOT IN (SELECT u.school_id FROM assignments a JOIN users u ON u.user_id = a.creator_id
                          WHERE a.created_ms BETWEEN {lo} AND {hi} AND u.school_id IS NOT NULL)
"""

INACTIVE_CLASSES_SQL = """
SELECT c.class_id, c.school_id, c.grade_id, COUNT(DISTINCT m.user_id) AS students
FROM classes c
JOIN class_members m ON m.class_id = c.class_id
JOIN users u ON u.user_id = m.user_id AND u.role = 0
WHERE c.class_id NOT IN (SELECT class_id FROM assignments
                         WHERE created_ms BETWEEN {lo} AND {hi} AND class_id IS NOT NULL)
GROUP BY c.class_id, c.school_id, c.grade_id
"""

CONTENT_USED_TOGETHER_SQL = """
WITH used AS (
  SELECT DISTINCT a.creator_id AS teacher, h.platform_id AS item
  FROM assignments a JOIN homeworks h USING (homework_id)
  WHERE a.creator_id IS NOT NULL AND h.platform_id > 0
), items AS (
  SELECT item, COUNT(*) AS teachers FROM used GROUP BY item
)
SELECT x.item AS item_a, y.item AS item_b, i.teachers AS teachers_a, j.teachers AS teachers_b, COUNT(*) AS both,
       COUNT(*) * (SELECT COUNT(DISTINCT teacher) FROM used) / (i.teachers * j.teachers) AS lift
FROM used x JOIN used y ON x.teacher = y.teacher AND x.item < y.item
JOIN items i ON i.item = x.item JOIN items j ON j.item = y.item
GROUP BY x.item, y.item, i.teachers, j.teachers
"""
