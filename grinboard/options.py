"""Job options, validated on construction so that invalid values fail before any data is read."""

from dataclasses import dataclass

DEFAULT_TOP_N = 10
DEFAULT_TRIGGER_SECONDS = 10
DEFAULT_WINDOW_SECONDS = 600


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError``, naming the option, unless each value is an integer >= ``minimum``."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
            raise ValueError(
                f"{name} must be a whole number of at least {minimum}, got {value!r}"
            )


def require_sliding_window(window_seconds: int, slide_seconds: int) -> None:
    """Raise ``ValueError`` unless the window duration is a positive multiple of the slide."""
    require_at_least(1, window_seconds=window_seconds, slide_seconds=slide_seconds)
    if window_seconds % slide_seconds:
        raise ValueError(
            f"window_seconds ({window_seconds}) must be a multiple of the slide ({slide_seconds})"
        )


@dataclass(frozen=True)
class JobOptions:
    """Options shared by all jobs that publish rankings.

    ``trigger_seconds`` is the publishing interval. ``watermark_seconds`` is how long a batch or
    window waits for late rows after it ends.
    """

    top_n: int = DEFAULT_TOP_N
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
    watermark_seconds: int = 0

    def __post_init__(self) -> None:
        require_at_least(1, top_n=self.top_n, trigger_seconds=self.trigger_seconds)
        require_at_least(0, watermark_seconds=self.watermark_seconds)

    @property
    def poll_seconds(self) -> int:
        """The interval between micro-batches.

        Spark emits a window up to two micro-batches after it ends. A job with a long trigger
        interval must therefore poll more often than it publishes, or it would lag by hours.
        """
        return min(self.trigger_seconds, DEFAULT_TRIGGER_SECONDS)


@dataclass(frozen=True)
class HourlyOptions(JobOptions):
    """Options for the hourly job, which ranks the rows of each trigger interval as one batch."""


@dataclass(frozen=True)
class WindowOptions(JobOptions):
    """Options for sliding-window jobs. The slide defaults to the trigger interval."""

    window_seconds: int = DEFAULT_WINDOW_SECONDS
    slide_seconds: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        require_sliding_window(self.window_seconds, self.slide)

    @property
    def slide(self) -> int:
        """Seconds between the ends of two consecutive windows."""
        return (
            self.trigger_seconds if self.slide_seconds is None else self.slide_seconds
        )
