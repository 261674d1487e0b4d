"""Extract the top-level members of a JSON object, preserving the raw text of each value.

Spark's parser rewrites non-string values: ``1.50`` becomes ``1.5``, long numbers lose precision,
and objects lose their whitespace. It also rejects very deep nesting and very long names and
numbers. The few affected values are matched against the JSON grammar here instead.
"""

from bookend.functions.sql import sql_list, quoted

WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
# One scanner step: an optional comma, an optional member name, then a scalar or a bracket.
_SCAN_STEP_PATTERN = (
    rf"\G{WHITESPACE_PATTERN}(,?){WHITESPACE_PATTERN}(?:({_STRING_PATTERN}){WHITESPACE_PATTERN}:{WHITESPACE_PATTERN})?"
    rf"({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}])"
)
_SCAN_STEPS_TYPE = (
    "array<struct<source: string, comma: string, name: string, token: string>>"
)

# ``due`` is the stack of expected closing brackets, and is null after a syntax error. ``tops``
# holds the indices of the steps at the top level of the outermost object.
_INITIAL_SCAN_STATE = "struct('}' AS due, true AS is_first, 0 AS number, cast(array() AS array<int>) AS tops)"
_SCAN_TRANSITION = """if(so_far.due <> '', struct(
    CASE WHEN step.token IN ('}', ']') THEN
             if(concat(step.comma, step.name, step.token) = left(so_far.due, 1),
                substring(so_far.due, 2), NULL)
         WHEN (step.comma = '') = so_far.is_first
              AND (step.name = '') = startswith(so_far.due, ']') THEN
             concat(decode(step.token, '{', '}', '[', ']', ''), so_far.due)
    END AS due,
    step.token IN ('{', '[') AS is_first,
    so_far.number + 1 AS number,
    if(so_far.due = '}', array_append(so_far.tops, so_far.number), so_far.tops) AS tops), so_far)"""


def _scan_object(text: str, result_expr: str) -> str:
    """Scan the leading object in ``text`` and evaluate ``result_expr``; null if there is none.

    ``result_expr`` can reference ``steps`` and the final scanner state, ``ended``.
    """
    body = f"regexp_extract({text}, {quoted(rf'(?s)^{WHITESPACE_PATTERN}[{{](.*)')})"
    groups = sql_list(
        *(
            f"regexp_extract_all({body}, {quoted(_SCAN_STEP_PATTERN)}, {n})"
            for n in range(4)
        )
    )
    return f"""transform(array(cast(arrays_zip({groups}) AS {_SCAN_STEPS_TYPE})), steps -> aggregate(
        steps, {_INITIAL_SCAN_STATE}, (so_far, step) -> {_SCAN_TRANSITION},
        ended -> if(ended.due = '', {result_expr}, NULL)))[0]"""


def extract_raw_members(text: str) -> str:
    """Return an array of each member's quoted ``name`` and raw ``source``; null for non-objects."""
    value_tail = (
        "array_join(slice(steps, top + 2, ended.tops[n + 1] - top - 1).source, '')"
    )
    member = f"struct(steps[top].name AS name, concat(steps[top].token, {value_tail}) AS source)"
    starts = "slice(ended.tops, 1, size(ended.tops) - 1)"
    return _scan_object(text, f"transform({starts}, (top, n) -> {member})")


def extract_trailing_text(text: str) -> str:
    """Return the text after the leading JSON object, or null if there is no such object."""
    body_length = "length(array_join(slice(steps, 1, ended.number).source, ''))"
    return _scan_object(
        text, f"substring({text}, instr({text}, '{{') + {body_length} + 1)"
    )
