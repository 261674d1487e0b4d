"""SQL expressions for parsing and serializing JSON record bodies.

Parsing is strict (no single quotes, no NaN) and stops at the end of the first object, so trailing
text is ignored. Only well-formed UTF-8 should be parsed.
"""

from collections.abc import Mapping

from bookend.functions.members import WHITESPACE_PATTERN, extract_raw_members
from bookend.functions.sql import sql_list, quoted
from bookend.topics import Field, Topic

CORRUPT_RECORD_COLUMN = "_unread"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
# Enumerate the characters so the regex uses a lookup table; ranges would be tested sequentially.
_UNESCAPED_CHARS = "".join(
    rf"\x{code:02X}" for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)
_CANONICAL_VALUE_PATTERNS = {
    "bigint": "[1-9][0-9]{0,17}",
    "string": f'"[{_UNESCAPED_CHARS}]*"',
}
# The start of a value the parser would rewrite, and a body size too small for an oversized name.
_LOSSY_VALUE_PATTERN = rf'"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}(?:[\[{{]|-0|-?[0-9]++[.eE]|-?[0-9]{{20}})'
_MAX_SAFE_BYTES = 40_000


def is_canonical_json(text: str, topic: Topic) -> str:
    """Check whether ``text`` matches the service's exact output format, in unescaped ASCII.

    Nearly all records do. They are known to be valid, and ``extract_canonical_field`` reads them
    without a JSON parser.
    """

    def build_member_pattern(field: Field) -> str:
        values = [f'"{value}"' for value in field.allowed] or [
            _CANONICAL_VALUE_PATTERNS[field.type]
        ]
        return f'"{field.name}":(?:{"|".join(values)}|null)'

    pattern = r"^\{" + ",".join(map(build_member_pattern, topic.fields)) + r"\}\z"
    return f"({text} RLIKE {quoted(pattern)})"


def extract_canonical_field(text: str, field: Field) -> str:
    """Extract a field's value from ``text``, which must satisfy ``is_canonical_json``."""
    opening, closing = ("", ",") if field.type == "bigint" else ('"', '"')
    prefix = quoted(f'"{field.name}":{opening}')
    token = f"substring_index(substring_index({text}, {prefix}, -1), '{closing}', 1)"
    if field.type == "bigint":
        return f"try_cast(trim(TRAILING '}}' FROM {token}) AS bigint)"
    return f"if(contains({text}, {prefix}), {token}, NULL)"


def to_parsable_json(text: str, topic: Topic) -> str:
    """Normalize ``text`` for lossless parsing, or return null if it is found not to be an object.

    Most inputs pass through unchanged. In the rest, any value other than a string, null or ordinary
    integer is quoted as raw text, and members with names too long for the topic are dropped.
    """
    bigint_names = (
        quoted(f'"{field.name}"') for field in topic.fields if field.type == "bigint"
    )
    max_name_length = 2 + max(len(field.name) for field in topic.fields) * len(
        r"\u0000"
    )
    keep_raw = rf"""member.source RLIKE '^(?:"|(?:null|0|-?[1-9][0-9]{{0,18}})\\z)'
                 OR member.source = '-0' AND member.name IN ({sql_list("''", *bigint_names)})"""
    value = f"if({keep_raw}, member.source, btrim(to_json(array(member.source)), '[]'))"
    entry = f"if(length(member.name) <= {max_name_length}, concat(member.name, ':', {value}), NULL)"
    entries = (
        f"array_join(transform({extract_raw_members(text)}, member -> {entry}), ',')"
    )
    is_safe = f"octet_length({text}) <= {_MAX_SAFE_BYTES} AND {text} NOT RLIKE {quoted(_LOSSY_VALUE_PATTERN)}"
    return f"if({is_safe}, {text}, concat('{{', {entries}, '}}'))"


def parse_object(text: str, members: Mapping[str, str]) -> str:
    """Parse ``text`` into a struct of ``members`` (name to SQL type), or null if it is blank.

    The extra ``CORRUPT_RECORD_COLUMN`` field is set if the text is not an object or a member has
    the wrong type.
    """
    schema = sql_list(
        *(f"`{name}` {sql_type}" for name, sql_type in members.items()),
        f"{CORRUPT_RECORD_COLUMN} string",
    )
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}')"
    return f"from_json({text}, {quoted(schema)}, {options})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null or contains only JSON whitespace."""
    return rf"({text} IS NULL OR {text} NOT RLIKE '[^ \t\r\n]')"


def is_json_object(text: str) -> str:
    """Check whether ``text`` starts with a complete JSON object, ignoring leading whitespace."""
    parsed = parse_object(text, {"_any": "string"})
    return f"(NOT {is_blank(text)} AND {parsed}.{CORRUPT_RECORD_COLUMN} IS NULL)"


def _tag_strings(text: str) -> str:
    """Prefix every JSON string in ``text``, including member names, with a tag character.

    Spark reads both ``"12"`` and ``12`` as the string 12; tagging makes them distinguishable.
    """
    return f"regexp_replace({text}, {quoted(_STRING_TOKEN)}, '\"{_STRING_TAG}$1')"


def is_integer_or_absent(text: str, name: str) -> str:
    """Check whether the last ``name`` member is missing, null or an unquoted 64-bit integer."""
    tagged_name = _STRING_TAG + name
    member = (
        f"{parse_object(_tag_strings(text), {tagged_name: 'string'})}.`{tagged_name}`"
    )
    return f"(try_cast(coalesce({member}, '0') AS bigint) IS NOT NULL)"


def get_member_types(text: str) -> str:
    """Return an array of (name, type) for top-level members, in order, or null for a non-object."""
    return f"""transform({extract_raw_members(text)}, member -> named_struct(
        'name', from_json(concat('[', member.name, ']'), 'array<string>')[0],
        'type', decode(left(member.source, 1), '"', 'string', '{{', 'object', '[', 'array',
                       'n', 'null', 't', 'boolean', 'f', 'boolean', 'number')))"""


def get_canonical_member_types(text: str, topic: Topic) -> str:
    """Fast path of ``get_member_types`` for text that satisfies ``is_canonical_json``."""

    def build_member_struct(field: Field) -> str:
        declared_type = "number" if field.type == "bigint" else "string"
        json_type = f"""if(contains({text}, '"{field.name}":null'), 'null', '{declared_type}')"""
        return f"named_struct('name', '{field.name}', 'type', {json_type})"

    return f"array({sql_list(*map(build_member_struct, topic.fields))})"


def to_service_json(topic: Topic) -> str:
    """Serialize the topic's columns as compact JSON, in declared order and including nulls."""
    members = sql_list(
        *(f"{quoted(field.name)}, {field.column}" for field in topic.fields)
    )
    return f"to_json(named_struct({members}), map('ignoreNullFields', 'false'))"
