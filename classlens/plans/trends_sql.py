"""Plain SQL statements of the trend queries, used to cross-check the Spark plans in DuckDB.

Placeholders: ``{lo}``, ``{hi}`` range bounds and ``{end_ex}`` the first ms after the last day;
``{d1}``, ``{d2}``, ``{m1}``, ``{m2}`` DATE literals; ``{tz}`` zone name; ``{k}`` a rank limit.
"""

from classlens.plans.school_sql import SCHOOL_SUBMISSIONS_SQL, SCHOOLS_WITH_USERS_SQL


def _local_date(ms: str) -> str:
    return f"CAST(timezone('{{tz}}', to_timestamp({ms} / 1000.0)) AS DATE)"


def _local_month(ms: str) -> str:
    return f"CAST(date_trunc('month', timezone('{{tz}}', to_timestamp({ms} / 1000.0))) AS DATE)"


SCHOOL_USAGE_DAILY_SQL = f"""
WITH up AS (
  SELECT u.school_id, {_local_date('s.upload_ms')} AS day, COUNT(*) AS uploads,
         COUNT(DISTINCT s.student_id) AS uploaders
  FROM submissions s JOIN users u ON u.user_id = s.student_id
  WHERE s.is_uploaded = 1 AND s.upload_ms >= {{lo}} AND s.upload_ms < {{end_ex}} AND u.school_id IS NOT NULL
  GROUP BY 1, 2
), gr AS (
  SELECT u.school_id, {_local_date('s.check_ms')} AS day, COUNT(*) AS graded
  FROM submissions s JOIN users u ON u.user_id = s.student_id
  WHERE s.is_uploaded = 1 AND s.is_checked = 1 AND s.check_ms >= {{lo}} AND s.check_ms < {{end_ex}}
    AND u.school_id IS NOT NULL
  GROUP BY 1, 2
), asg AS (
  SELECT u.school_id, {_local_date('a.created_ms')} AS day, COUNT(*) AS assignments
  FROM assignments a JOIN users u ON u.user_id = a.creator_id
  WHERE a.created_ms >= {{lo}} AND a.created_ms < {{end_ex}} AND u.school_id IS NOT NULL
  GROUP BY 1, 2
), reg AS (
  SELECT school_id, {_local_date('created_ms')} AS day, COUNT(*) AS registrations
  FROM users WHERE created_ms >= {{lo}} AND created_ms < {{end_ex}} AND school_id IS NOT NULL
  GROUP BY 1, 2
), k AS (
  SELECT school_id, day FROM up UNION SELECT school_id, day FROM gr
  UNION SELECT school_id, day FROM asg UNION SELECT school_id, day FROM reg
)
SELECT k.school_id, k.day, COALESCE(up.uploads, 0) AS uploads, COALESCE(up.uploaders, 0) AS uploaders,
       COALESCE(gr.graded, 0) AS graded, COALESCE(asg.assignments, 0) AS assignments,
       COALESCE(reg.registrations, 0) AS registrations
FROM k
LEFT JOIN up ON up.school_id = k.school_id AND up.day = k.day
LEFT JOIN gr ON gr.school_id = k.school_id AND gr.day = k.day
LEFT JOIN asg ON asg.school_id = k.school_id AND asg.day = k.day
LEFT JOIN reg ON reg.school_id = k.school_id AND reg.day = k.day
"""

SCHOOL_WEEKLY_TREND_SQL = f"""
WITH w AS (
  SELECT u.school_id, CAST(date_trunc('week', {_local_date('s.upload_ms')}) AS DATE) AS week,
         COUNT(*) AS uploads, COUNT(DISTINCT s.student_id) AS active_students
  FROM submissions s JOIN users u ON u.user_id = s.student_id
  WHERE s.is_uploaded = 1 AND s.student_id IS NOT NULL AND u.school_id IS NOT NULL AND s.upload_ms IS NOT NULL
  GROUP BY 1, 2
), cur AS (SELECT * FROM w WHERE week BETWEEN {{d1}} AND {{d2}}),
prev AS (
  SELECT school_id, CAST(week + INTERVAL 7 DAY AS DATE) AS week, uploads AS prev_uploads,
         active_students AS prev_active_students
  FROM w WHERE CAST(week + INTERVAL 7 DAY AS DATE) BETWEEN {{d1}} AND {{d2}}
)
SELECT COALESCE(c.school_id, p.school_id) AS school_id, COALESCE(c.week, p.week) AS week,
       COALESCE(c.uploads, 0) AS uploads, COALESCE(c.active_students, 0) AS active_students,
       COALESCE(p.prev_uploads, 0) AS prev_uploads, COALESCE(p.prev_active_students, 0) AS prev_active_students,
       COALESCE(c.uploads, 0) - COALESCE(p.prev_uploads, 0) AS change
FROM cur c FULL OUTER JOIN prev p ON p.school_id = c.school_id AND p.week = c.week
WHERE COALESCE(c.uploads, 0) <> 0 OR COALESCE(p.prev_uploads, 0) <> 0
"""

AREA_USAGE_ROLLUP_SQL = """
WITH base AS (
  SELECT sc.province_id, sc.city_id, sc.school_id, s.student_id
  FROM submissions s JOIN users u ON u.user_id = s.student_id JOIN schools sc ON sc.school_id = u.school_id
  WHERE s.is_uploaded = 1 AND s.upload_ms BETWEEN {lo} AND {hi} AND s.student_id IS NOT NULL
)
SELECT 'city' AS level, province_id, city_id, COUNT(*) AS uploads, COUNT(DISTINCT student_id) AS students,
       COUNT(DISTINCT school_id) AS schools
FROM base GROUP BY province_id, city_id
UNION ALL
SELECT 'province', province_id, NULL, COUNT(*), COUNT(DISTINCT student_id), COUNT(DISTINCT school_id)
FROM base GROUP BY province_id
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*), COUNT(DISTINCT student_id), COUNT(DISTINCT school_id) FROM base
"""

TOP_SCHOOLS_BY_SUBMISSIONS_SQL = """
WITH ss AS (""" + SCHOOL_SUBMISSIONS_SQL + """),
c AS (
  SELECT sc.province_id, sc.school_id, ss.submissions, ss.submitting_students
  FROM schools sc JOIN ss ON ss.school_id = sc.school_id WHERE ss.submissions > 0
)
SELECT province_id, rank, school_id, submissions, submitting_students
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY province_id ORDER BY submissions DESC, school_id) AS rank FROM c) r
WHERE rank <= {k}
"""

TOP_TEACHERS_PER_SCHOOL_SQL = """
WITH g AS (
  SELECT a.creator_id AS teacher_id, COUNT(*) AS graded, COUNT(DISTINCT s.student_id) AS graded_students
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE s.is_checked = 1 AND s.check_ms BETWEEN {lo} AND {hi} AND a.creator_id IS NOT NULL
  GROUP BY a.creator_id
), c AS (
  SELECT u.school_id, g.* FROM g JOIN users u ON u.user_id = g.teacher_id
  WHERE u.school_id IS NOT NULL AND g.graded > 0
)
SELECT school_id, rank, teacher_id, graded, graded_students
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id ORDER BY graded DESC, teacher_id) AS rank FROM c) r
WHERE rank <= {k}
"""

ACTIVE_STUDENTS_ROLLING_SQL = f"""
WITH act AS (
  SELECT DISTINCT student_id, {_local_date('upload_ms')} AS day
  FROM submissions WHERE is_uploaded = 1 AND upload_ms > 0 AND student_id IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(CAST({{d1}} AS TIMESTAMP), CAST({{d2}} AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT d.day,
       (SELECT COUNT(DISTINCT student_id) FROM act WHERE act.day = d.day) AS dau,
       (SELECT COUNT(DISTINCT student_id) FROM act WHERE act.day BETWEEN d.day - 6 AND d.day) AS wau,
       (SELECT COUNT(DISTINCT student_id) FROM act WHERE act.day BETWEEN d.day - 29 AND d.day) AS mau
FROM days d
"""

MONTHLY_ACTIVE_TEACHERS_SQL = f"""
WITH act AS (
  SELECT DISTINCT creator_id AS teacher_id, {_local_month('created_ms')} AS month
  FROM assignments WHERE creator_id IS NOT NULL AND created_ms IS NOT NULL
  UNION
  SELECT a.creator_id, {_local_month('s.check_ms')}
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE s.is_checked = 1 AND a.creator_id IS NOT NULL AND s.check_ms IS NOT NULL
), months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(CAST({{m1}} AS TIMESTAMP), CAST({{m2}} AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
)
SELECT m.month,
       (SELECT COUNT(*) FROM act WHERE act.month = m.month) AS active,
       (SELECT COUNT(*) FROM act WHERE act.month = m.month AND NOT EXISTS (
          SELECT 1 FROM act p WHERE p.teacher_id = act.teacher_id
                                AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))) AS new,
       (SELECT COUNT(*) FROM act WHERE act.month = m.month AND EXISTS (
          SELECT 1 FROM act n WHERE n.teacher_id = act.teacher_id
                                AND n.month = CAST(m.month + INTERVAL 1 MONTH AS DATE))) AS retained
FROM months m
"""

REGISTRATION_COHORT_RETENTION_SQL = f"""
WITH c AS (
  SELECT user_id, {_local_month('created_ms')} AS cohort
  FROM users WHERE role = 0 AND created_ms IS NOT NULL
), cohorts AS (SELECT * FROM c WHERE cohort BETWEEN {{m1}} AND {{m2}}),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort),
act AS (
  SELECT DISTINCT student_id, {_local_month('upload_ms')} AS month
  FROM submissions WHERE is_uploaded = 1 AND student_id IS NOT NULL AND upload_ms IS NOT NULL
),
grid AS (SELECT s.cohort, s.cohort_size, CAST(o.range AS INTEGER) AS month_offset
         FROM sizes s JOIN range(0, {{k}} + 1) o ON true)
SELECT g.cohort, g.month_offset, g.cohort_size,
       (SELECT COUNT(*) FROM cohorts c JOIN act ON act.student_id = c.user_id
         WHERE c.cohort = g.cohort AND act.month = CAST(g.cohort + to_months(g.month_offset) AS DATE)) AS active
FROM grid g
"""

REGISTRATIONS_BY_ROLE_DAILY_SQL = f"""
SELECT {_local_date('created_ms')} AS day, role, COUNT(*) AS users,
       COUNT(CASE WHEN status = 1 THEN 1 END) AS active_users
FROM users WHERE created_ms >= {{lo}} AND created_ms < {{end_ex}}
GROUP BY 1, 2
"""

HOURLY_ACTIVITY_PROFILE_SQL = """
WITH r AS (
  SELECT student_id, timezone('{tz}', to_timestamp(upload_ms / 1000.0)) AS lt
  FROM submissions WHERE is_uploaded = 1 AND upload_ms BETWEEN {lo} AND {hi}
)
SELECT CAST(isodow(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour, COUNT(*) AS uploads,
       COUNT(DISTINCT student_id) AS students, COUNT(*) / (SELECT COUNT(*) FROM r) AS share
FROM r GROUP BY 1, 2
"""

PERIOD_COMPARISON_SQL = (
    "WITH a AS (" + SCHOOL_SUBMISSIONS_SQL.replace("{lo}", "{lo_a}").replace("{hi}", "{hi_a}") + "),\n"
    "b AS (" + SCHOOL_SUBMISSIONS_SQL.replace("{lo}", "{lo_b}").replace("{hi}", "{hi_b}") + "),\n"
    "s AS (" + SCHOOLS_WITH_USERS_SQL + ")\n"
    """SELECT s.school_id, COALESCE(a.submissions, 0) AS submissions_a, COALESCE(a.submitting_students, 0) AS students_a,
       COALESCE(b.submissions, 0) AS submissions_b, COALESCE(b.submitting_students, 0) AS students_b,
       CASE WHEN COALESCE(a.submissions, 0) = 0 THEN NULL
            ELSE 100.0 * (COALESCE(b.submissions, 0) - a.submissions) / a.submissions END AS change_pct
FROM s LEFT JOIN a ON a.school_id = s.school_id LEFT JOIN b ON b.school_id = s.school_id
WHERE COALESCE(a.submissions, 0) <> 0 OR COALESCE(a.submitting_students, 0) <> 0
   OR COALESCE(b.submissions, 0) <> 0 OR COALESCE(b.submitting_students, 0) <> 0
"""
)
