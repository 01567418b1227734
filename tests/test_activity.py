"""Activity estimates from daily sketches, against exact counts."""

from __future__ import annotations

from datetime import date

from ordertide.operators.activity import activity_between, daily_activity
from ordertide.plans import lines
from ordertide.sources.tables import read_table


def _exact(rows, first, last):
    """Exact counts over (day, user, order) rows of the days from ``first`` to ``last``."""
    own = [r for r in rows if first <= r[0] <= last]
    users, before = ({r[1] for r in part} - {None} for part in (own, [r for r in rows if r[0] < first]))
    return len(own), len(users), len({r[2] for r in own} - {None}), len(users | before), len(users & before)


def _close(row, exact):
    assert row["line_count"] == exact[0]
    for name, count in zip(("users", "orders", "users_so_far"), exact[1:]):
        assert abs(row[name] - count) <= 0.05 * count
    assert abs(row["returning_users"] - exact[4]) <= 0.05 * exact[3]


def test_estimates_are_close_for_months_and_other_periods(spark, data_dir):
    fact = read_table(spark, data_dir, "order_lines")
    rows = [(r[0].date(), r[1], r[2]) for r in fact.select("created_at", "user_id", "order_id").where("created_at IS NOT NULL").collect()]
    months = lines.active_user_estimates(spark, data_dir).collect()
    assert {r["month"].date() for r in months} == {day.replace(day=1) for day, _, _ in rows}
    for row in months:
        first = row["month"].date()
        _close(row, _exact(rows, first, max(day for day, _, _ in rows if day.replace(day=1) == first)))
    daily = daily_activity(fact).persist()
    for first, last in ((date(2024, 1, 9), date(2024, 2, 3)), (date(2024, 3, 5), date(2024, 3, 5)), (date(2030, 1, 1), date(2030, 1, 2))):
        _close(activity_between(daily, first, last).first(), _exact(rows, first, last))
