"""SQL expressions for a log record's envelope: its key and headers."""

from string import ascii_lowercase, ascii_uppercase

from bookend.functions.sql import quoted

# Some producers put the value's class name in this header. It is never forwarded.
TYPE_HEADER = "__TypeId__"


def decode_utf8(binary: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(string({binary}))"


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def ascii_upper(text: str) -> str:
    """Uppercase only the ASCII letters in ``text``."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def last_header(name: str) -> str:
    """Return the decoded value of the last header named exactly ``name``, or null."""
    reverse_position = (
        f"nullif(array_position(reverse(headers.header_key), {quoted(name)}), 0)"
    )
    return decode_utf8(
        f"try_element_at(headers.header_value, -int({reverse_position}))"
    )


def drop_header(name: str) -> str:
    """Remove all headers named exactly ``name``. A null header array stays null."""
    return f"filter(headers, entry -> NOT (entry.header_key <=> {quoted(name)}))"


KEY_TEXT = decode_utf8("record_key")
TRACE = last_header("trace")
UNKNOWN_PRODUCER = quoted("unknown")
PRODUCER = f"coalesce({last_header('producer')}, {UNKNOWN_PRODUCER})"
VALUE_BYTES = "bigint(coalesce(length(record_value), 0))"
