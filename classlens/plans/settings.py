"""Default parameters of the ready-to-run jobs.

Every report takes its period and zone as arguments. The ``run_*`` job functions, which read the
tables from a folder and return one result, fall back to these defaults: the platform's school
year 2015-09-01 to 2016-08-31 in its local zone (UTC+08:00), and a nightly run on 2016-01-23 at
02:00 local time, which reports on 2016-01-22.
"""

from __future__ import annotations

from datetime import date, datetime

from classlens.functions.timerange import DayRange

DEFAULT_TZ = "Asia/Shanghai"
DEFAULT_FIRST_DAY = date(2015, 9, 1)
DEFAULT_LAST_DAY = date(2016, 8, 31)
DEFAULT_PERIOD = DayRange(DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, DEFAULT_TZ)
# A second period for comparisons and trend queries: the autumn term that follows.
DEFAULT_NEXT_PERIOD = DayRange(date(2016, 9, 1), date(2016, 12, 31), DEFAULT_TZ)
DEFAULT_RUN_TIME = datetime(2016, 1, 23, 2, 0, 0)
DEFAULT_FIRST_MONTH = date(2015, 9, 1)
DEFAULT_LAST_MONTH = date(2016, 8, 1)


def render_sql(sql: str, **params) -> str:
    """Fill the ``{name}`` placeholders of a cross-check SQL text with literal values."""
    return sql.format(**params)


def period_sql(sql: str, days: DayRange = DEFAULT_PERIOD, **extra) -> str:
    """Render a SQL text over a day range (``{lo}``, ``{hi}``, ``{end_ex}``, ``{tz}``, ``{d1}``, ``{d2}``)."""
    return render_sql(sql, **days.sql_params(), **extra)
