import pytest

from fairtouch.options import PathOptions, ReportWindow, midnight_ms

RAW_OPTIONS = {
    "hold": "from 2024-01-03!",
    "start": "2024-01-10",
    "finish": "2024-01-25T12:00",
    "goals": "1, 2",
    "products": ["cards"],
    "platforms": "ga,bq",
    "mode": "TRUE",
    "depth": "ad",
}


def test_parses_raw_options():
    window = ReportWindow(1704229200000, 1704834000000, 1706130000000)
    expected = PathOptions(window, ("1", "2"), ("cards",), ("ga", "bq"), True, "ad")
    assert PathOptions.parse(**RAW_OPTIONS) == expected


def test_accepts_open_mode_and_window_without_lookback():
    options = PathOptions.parse(**RAW_OPTIONS | {"hold": "2024-01-10", "mode": False})
    assert options.window.hold_ms == options.window.start_ms
    assert options.converting is False


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"hold": "03.01.2024"}, "no yyyy-MM-dd"),
        ({"hold": None}, "no yyyy-MM-dd"),
        ({"hold": "2023-02-31"}, "not a date"),
        ({"hold": "2024-01-11"}, "order"),
        ({"finish": "2024-01-10"}, "order"),
        ({"platforms": "ga,crm"}, "unknown platforms"),
        ({"goals": " , "}, "missing options: goals"),
        ({"depth": None}, "missing options: depth"),
        ({"mode": "yes"}, "true or false"),
    ],
)
def test_rejects_invalid_options(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        PathOptions.parse(**RAW_OPTIONS | change)


def test_midnight_ms_supports_named_time_zones():
    assert midnight_ms("2024-07-01", "Europe/London") == midnight_ms(
        "2024-07-01", "+01:00"
    )
