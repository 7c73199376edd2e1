from datetime import date, timedelta

from rowferry.frames import create_small_df
from rowferry.operators.growth import forecast_growth, volume_alerts
from tests.support import assert_close, assert_rows, collect_rows


def make_arrivals_df(spark, counts):
    rows = [(name, day) for (name, day), count in counts.items() for _ in range(count)]
    return create_small_df(spark, rows, "table_name string, day date")


def test_forecasts_follow_linear_trend_and_clamp_at_zero(spark):
    counts = {
        ("flat", date(2024, 5, 9)): 4,
        ("gap", date(2023, 12, 31)): 1,
        ("gap", date(2024, 2, 1)): 5,
        ("dying", date(2024, 1, 1)): 5,
        ("dying", date(2024, 2, 1)): 3,
    }
    assert_close(
        forecast_growth(make_arrivals_df(spark, counts), months=2),
        [
            ("flat", 1, 4.0, 8.0),
            ("flat", 2, 4.0, 12.0),
            ("gap", 1, 6.0, 12.0),
            ("gap", 2, 8.0, 20.0),
            ("dying", 1, 1.0, 9.0),
            ("dying", 2, 0.0, 9.0),
        ],
    )


def test_volume_anomalies_alert_without_affecting_prediction(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(42)]
    baseline = {
        ("t", day): (10 if day.weekday() > 4 else 100) + n for n, day in enumerate(days)
    }
    observed = {**baseline, ("t", days[30]): 0, ("t", days[35]): 300}
    observed |= {("too new", day): 1 for day in days[1:]}
    alerts_df = volume_alerts(make_arrivals_df(spark, observed), held_out_days=14)
    expected = [(day, float(baseline["t", day])) for day in days[28:]]
    assert_close(alerts_df.select("load_day", "expected_rows"), expected)
    triggered = [
        row
        for row in collect_rows(alerts_df.select("load_day", "alert"))
        if row[1] != "ok"
    ]
    assert triggered == [(days[30], "low"), (days[35], "high")]
    assert_rows(alerts_df.select("table_name").distinct(), [("t",)])
