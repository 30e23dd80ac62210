"""Parse duration strings into integer microseconds and format them back into strings."""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_DURATION_PATTERN = r"r'\A *(?:\d{1,5} days )?\d\d:\d\d:\d\d(?:\.\d+)? *\z'"
_CANONICAL_DURATION_PATTERN = r"r'\A0 days \d\d:\d\d:\d\d(?:\.\d\d\d\d\d\d)?\z'"
_DAY_PREFIX_PATTERN = r"r'(?s)\A *0 days (\d\d:\d\d:\d\d(?:\.\d+)?).*'"


def to_micros(text: str) -> str:
    """Parse ``[D days ]HH:MM:SS[.fraction]``, truncating the fraction to six digits. Other input yields null.

    This runs for every telemetry sample, so a fast path parses the canonical format at fixed byte offsets, in a third
    of the time of the regex fallback. The lambda in the fallback also makes Spark generate a separate method for each
    use. Inlined into one method, four uses exceed the JVM's JIT size limit, and the whole scan runs interpreted.
    """

    def parse_digits(start: int, length: int) -> str:
        return f"bigint(string(substr(binary({text}), {start}, {length})))"

    fast_path = (
        f"({parse_digits(8, 2)} * 3600L + {parse_digits(11, 2)} * 60L + {parse_digits(14, 2)}) * {MICROS_PER_SECOND}L"
        f" + if(octet_length({text}) > 15, {parse_digits(17, 6)}, 0L)"
    )
    time_parts = f"split(regexp_extract({text}, '..:..:..', 0), ':')"
    seconds = (
        f"aggregate({time_parts}, 0L, (total, part) -> total * 60L + bigint(part))"
    )
    days = rf"bigint('0' || regexp_extract({text}, r'(\d+) days'))"
    fraction = rf"bigint(rpad(regexp_extract({text}, r'\.(\d+)'), 6, '0'))"
    fallback = f"({days} * 86400L + {seconds}) * {MICROS_PER_SECOND}L + {fraction}"
    return f"CASE WHEN {text} RLIKE {_CANONICAL_DURATION_PATTERN} THEN {fast_path} WHEN {text} RLIKE {_DURATION_PATTERN} THEN {fallback} END"


def has_day_prefix(text: str) -> str:
    """Check whether the trimmed string starts with ``0 days``."""
    return f"startswith(trim({text}), '0 days ')"


def without_day_prefix(text: str) -> str:
    """Extract the time from a string starting with ``0 days HH:MM:SS[.fraction]``. Other strings are unchanged."""
    return f"regexp_replace({text}, {_DAY_PREFIX_PATTERN}, '$1')"


def to_whole_seconds(micros: str) -> str:
    return f"({micros} div {MICROS_PER_SECOND})"


def to_fractional_seconds(micros: str) -> str:
    return f"({micros} / {MICROS_PER_SECOND})"


def to_whole_minutes(micros: str) -> str:
    return f"({micros} div {MICROS_PER_MINUTE})"


def to_epoch_minutes(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to whole minutes since the Unix epoch, independent of the session time zone."""
    return f"(bigint({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div 60)"


def format_clock_time(micros: str) -> str:
    """Format microseconds as ``HH:MM:SS.ffffff``, with days included in the hours."""
    parts = f"{micros} div {60 * MICROS_PER_MINUTE}, {micros} div {MICROS_PER_MINUTE} % 60, {micros} div {MICROS_PER_SECOND} % 60, {micros} % {MICROS_PER_SECOND}"
    return _format_or_null(micros, "%02d:%02d:%02d.%06d", parts)


def format_duration(micros: str) -> str:
    """Format microseconds as ``D days HH:MM:SS.ffffff``, the timing source's format, which ``to_micros`` parses."""
    days = f"{micros} div {24 * 60 * MICROS_PER_MINUTE}"
    hours = f"{micros} div {60 * MICROS_PER_MINUTE} % 24"
    parts = f"{days}, {hours}, {micros} div {MICROS_PER_MINUTE} % 60, {micros} div {MICROS_PER_SECOND} % 60, {micros} % {MICROS_PER_SECOND}"
    return _format_or_null(micros, "%d days %02d:%02d:%02d.%06d", parts)


def format_lap_time(seconds: str) -> str:
    """Format seconds as ``M:SS.mmm``, as shown on a timing screen."""
    millis = f"bigint(rint({seconds} * 1000))"
    return _format_or_null(
        seconds,
        "%d:%02d.%03d",
        f"{millis} div 60000, {millis} div 1000 % 60, {millis} % 1000",
    )


def format_race_time(seconds: str) -> str:
    """Format whole seconds as ``H:MM:SS.000``."""
    return _format_or_null(
        seconds,
        "%d:%02d:%02d.000",
        f"{seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60",
    )


def _format_or_null(value: str, pattern: str, parts: str) -> str:
    # Without the null check, format_string renders a null as the string "null".
    return f"if({value} IS NULL, NULL, format_string('{pattern}', {parts}))"
