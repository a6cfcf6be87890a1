"""Plain SQL statements for the queries of ``approximate`` whose result is exact."""

APPROX_TOP_ASSIGNMENTS_SQL = """
WITH r AS (SELECT assignment_id FROM submissions WHERE is_uploaded = 1 AND upload_ms BETWEEN {lo} AND {hi})
SELECT assignment_id, COUNT(*) AS uploads FROM r
GROUP BY assignment_id
HAVING COUNT(*) >= 0.001 * (SELECT COUNT(*) FROM r)
"""
