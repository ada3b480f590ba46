"""Job run metadata (id and start time) and defaults for the named queries."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta


@dataclass(frozen=True)
class Run:
    """One execution of a job. The start time is captured once, so all of its tables share it."""

    id: str
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if not self.id.strip():
            raise ValueError("A run needs an id that is not blank.")

    @property
    def time_text(self) -> str:
        """The start as UTC text that sorts in time order, such as `2024-07-01T06:00:00Z`."""
        return f"{self.started_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


# A fixed default as-of date keeps the named queries reproducible.
AS_OF = date(2024, 7, 1)
LAST_DAY = AS_OF - timedelta(days=1)
FIRST_RUN = Run("run_001", datetime(2024, 7, 1, 6, tzinfo=UTC))
SECOND_RUN = Run("run_002", datetime(2024, 7, 8, 6, tzinfo=UTC))
