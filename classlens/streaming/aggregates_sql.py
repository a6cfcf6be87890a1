"""Plain SQL statements of the final streaming tables, used to cross-check them in DuckDB."""


def _local_date(ms: str) -> str:
    return f"CAST(timezone('{{tz}}', to_timestamp({ms} / 1000.0)) AS DATE)"


STREAM_STUDENT_GRADED_COUNTS_SQL = f"""
SELECT student_id, {_local_date('check_ms')} AS day, COUNT(student_id) AS graded, MIN(check_ms) AS check_ms
FROM submissions WHERE is_checked = 1 AND check_ms > 0
GROUP BY 1, 2
"""

STREAM_SCHOOL_DAILY_UPLOADS_SQL = f"""
SELECT u.school_id, {_local_date('s.upload_ms')} AS day, COUNT(*) AS uploads, COUNT(DISTINCT s.student_id) AS students
FROM submissions s JOIN users u ON u.user_id = s.student_id
WHERE s.is_uploaded = 1 AND s.upload_ms > 0 AND u.school_id IS NOT NULL
GROUP BY 1, 2
"""

STREAM_TEACHER_DAILY_GRADING_SQL = f"""
SELECT a.creator_id AS teacher_id, a.class_id, {_local_date('s.check_ms')} AS day, COUNT(*) AS graded,
       COUNT(DISTINCT s.student_id) AS graded_students
FROM submissions s LEFT JOIN assignments a ON a.assignment_id = s.assignment_id
WHERE s.is_checked = 1 AND s.check_ms > 0
GROUP BY 1, 2, 3
"""

STREAM_ASSIGNMENT_PROGRESS_SQL = """
SELECT assignment_id,
       COUNT(CASE WHEN is_uploaded = 1 THEN 1 END) AS uploads,
       COUNT(DISTINCT CASE WHEN is_uploaded = 1 THEN student_id END) AS uploaders,
       COUNT(CASE WHEN is_checked = 1 THEN 1 END) AS graded,
       MAX(CASE WHEN upload_ms IS NULL THEN check_ms WHEN check_ms IS NULL THEN upload_ms
                ELSE greatest(upload_ms, check_ms) END) AS last_event_ms
FROM submissions
GROUP BY assignment_id
"""

STUDENT_UPLOAD_SESSIONS_SQL = """
WITH t AS (
  SELECT student_id, upload_ms, assignment_id FROM submissions
  WHERE is_uploaded = 1 AND upload_ms > 0 AND student_id IS NOT NULL
), d AS (SELECT DISTINCT student_id, upload_ms FROM t),
g AS (
  SELECT student_id, upload_ms,
         CASE WHEN upload_ms - LAG(upload_ms) OVER (PARTITION BY student_id ORDER BY upload_ms) <= 1800000
              THEN 0 ELSE 1 END AS s
  FROM d
), n AS (
  SELECT student_id, upload_ms,
         SUM(s) OVER (PARTITION BY student_id ORDER BY upload_ms ROWS UNBOUNDED PRECEDING) AS sess
  FROM g
)
SELECT t.student_id, MIN(t.upload_ms) AS session_start, MAX(t.upload_ms) AS session_end,
       COUNT(*) AS uploads, COUNT(DISTINCT t.assignment_id) AS assignments
FROM t JOIN n ON n.student_id = t.student_id AND n.upload_ms = t.upload_ms
GROUP BY t.student_id, n.sess
"""
