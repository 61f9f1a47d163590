"""Sessions, stored daily summaries of active users, and the log index. All rows are made up."""

import datetime as dt
from fundflow.operators.sessions import app_sessions
from fundflow.plans.active_users import ActiveUsers
from tests.helpers import raw, sorted_rows, ts


def test_a_pause_of_the_gap_keeps_a_session_and_a_longer_one_ends_it(spark):
    times = ["2024-02-01 23:50", "2024-02-02 00:20", "2024-02-02 00:20", "2024-02-02 00:50:01", "1969-12-31 23:59:59"]
    rows = [dict(event_id=i, user_id=7, event_at=ts(t), event_type="receipt_scan_started" if i == 1 else None)
            for i, t in enumerate(times)] + [dict(event_id=9, user_id=7), dict(event_id=10, event_at=ts(times[0]))]
    got = app_sessions(raw(spark, "app_events", rows))
    assert {tuple(r) for r in got.collect()} == {
        (7, ts(times[0]), ts(times[1]), 3, 1, 0), (7, ts(times[3]), ts(times[3]), 1, 0, 0),
        (7, ts(times[4]), ts(times[4]), 1, 0, 0), (None, ts(times[0]), ts(times[0]), 1, 0, 0)}


def test_late_events_renew_only_their_days(spark, tmp_path):
    loaded = [dt.datetime(2024, 4, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    event = lambda i, user, day, batch=0: dict(event_id=i, user_id=user, event_at=ts(f"2024-03-{day:02} 10:00"),
                                               _ingested_at=loaded[batch])
    first = [event(1, 1, 1), event(2, 2, 1), event(3, 1, 8), event(4, 3, 20)]
    # Event 4 moves from the 20th to the 8th, so the 20th has none left.
    late = [event(5, 4, 1, 1), event(4, 3, 8, 1)]
    stored = ActiveUsers(spark, str(tmp_path))
    assert stored.apply_deliveries(1, raw(spark, "app_events", first), raw(spark, "app_events", first))
    both = raw(spark, "app_events", first + late)
    assert stored.apply_deliveries(2, raw(spark, "app_events", late), both)
    assert not stored.apply_deliveries(2, raw(spark, "app_events", late), both)
    assert stored.table.read().filter("batch = 2").count() == 3
    assert sorted_rows(stored.rolling()) == [(dt.date(2024, 3, 1), 3, 3), (dt.date(2024, 3, 8), 2, 4)]
    assert stored.between(dt.date(2024, 3, 2), dt.date(2024, 3, 31)) == 2
    assert stored.between(dt.date(2025, 1, 1), dt.date(2025, 1, 2)) == 0
