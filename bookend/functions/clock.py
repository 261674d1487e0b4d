"""Time arithmetic in UTC, independent of the session time zone."""

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"(unix_millis({end}) - unix_millis({start}))"


def add_millis(timestamp: str, offset_ms: int) -> str:
    """Add ``offset_ms`` milliseconds to ``timestamp``."""
    return f"timestamp_millis(unix_millis({timestamp}) + {offset_ms})"


def period_number(timestamp: str, period_ms: int) -> str:
    """Return the index, from the epoch, of the fixed-length period containing ``timestamp``."""
    millis = f"unix_millis({timestamp})"
    return f"(({millis} - pmod({millis}, {period_ms})) div {period_ms})"


def period_start(period_index: str, period_ms: int) -> str:
    """Return the start timestamp of the period with the given index."""
    return f"timestamp_millis(bigint({period_index}) * {period_ms})"


def utc_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the UTC hour."""
    return period_start(period_number(timestamp, HOUR_MS), HOUR_MS)


def utc_day(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int({period_number(timestamp, DAY_MS)}))"
