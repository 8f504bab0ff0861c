"""Job options apply defaults and reject invalid values at construction."""

import pytest

from grinboard.options import HourlyOptions, WindowOptions


def test_defaults():
    assert (HourlyOptions().top_n, HourlyOptions().trigger_seconds) == (10, 10)
    options = WindowOptions()
    assert (options.top_n, options.trigger_seconds, options.window_seconds) == (
        10,
        10,
        600,
    )


def test_slide_defaults_to_trigger_interval():
    assert WindowOptions(trigger_seconds=150).slide == 150
    assert WindowOptions(trigger_seconds=7, slide_seconds=300).slide == 300


def test_poll_interval_is_capped_for_long_triggers():
    assert HourlyOptions(trigger_seconds=3600).poll_seconds == 10
    assert WindowOptions(trigger_seconds=2).poll_seconds == 2


@pytest.mark.parametrize("kind", [HourlyOptions, WindowOptions])
@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("top_n", 0),
        ("top_n", "10"),
        ("top_n", True),
        ("trigger_seconds", -1),
        ("trigger_seconds", 2.5),
        ("watermark_seconds", -1),
    ],
)
def test_validation_error_includes_option_name(kind, name, value):
    with pytest.raises(ValueError, match=name):
        kind(**{name: value})


@pytest.mark.parametrize("window_seconds", [100, 250])
def test_window_must_be_multiple_of_slide(window_seconds):
    with pytest.raises(ValueError, match="multiple of the slide"):
        WindowOptions(trigger_seconds=150, window_seconds=window_seconds)
