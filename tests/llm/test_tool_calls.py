"""Tests for tool call linking and JSON Schema validation, using synthetic conversations."""

import json
import re

import pytest
from pyspark.sql.functions import col, lit, when

from playledger.llm.json_schema import parse, violations
from playledger.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from playledger.sources.readers import inline_table
from tests.llm.support import add_conflicting_columns
from tests.support import get_physical_plan, to_sorted_tuples

LOG_SCHEMA = f"""
    conv_id long, turn long, role string, text string,
    tool_calls {CALLS_TYPE}, tool_call_id string"""
TOOLS = {"f": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_message(conv_id, turn, text, *calls, role="assistant"):
    return conv_id, turn, role, text, list(calls) or None, None


def call(call_id, arguments="{}", name="f"):
    return {"id": call_id, "name": name, "arguments": arguments}


def after(call_id, *dependency_ids):
    return call(
        call_id, json.dumps({"of": [f"$ref:{dep_id}" for dep_id in dependency_ids]})
    )


def make_tool_response(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def outline(line):
    conv_id, _, kind, errors, text = line
    content = json.loads(text)
    call_id = (
        content.get("tool_call", {}).get("id")
        if kind == "call"
        else content.get("tool_call_id")
    )
    return (
        conv_id,
        kind,
        call_id if kind != "message" else content["content"][:5],
        *errors,
    )


def test_calls_and_results_are_linked_ordered_and_validated(spark):
    rows = [
        make_message(1, 0, "Hi", role="user"),
        make_message(
            1, 1, None, after("c", "a", "b"), after("b", "a"), call("a"), call("d")
        ),
        *(
            make_tool_response(1, turn, call_id)
            for turn, call_id in ((2, "c"), (3, "d"), (5, "b"), (0, "a"))
        ),
        make_message(1, 4, "Done", call("e", '{"n": "$ref:a"}')),
        make_tool_response(1, 6, "e"),
        make_message(
            2, 0, "x" * 500_000, after("a", "b"), after("b", "a"), after("c", "later")
        ),
        make_message(
            2,
            1,
            "",
            call("later", '{"n": 1.5}'),
            call("c", "{", "g"),
            call(None, None, None),
        ),
        *(make_tool_response(2, 2, call_id) for call_id in ("a", "b", "c", "later")),
        make_tool_response(2, 3, "later", "again"),
        make_tool_response(2, 4, "nobody"),
        make_tool_response(2, 5, None),
        make_message(None, None, None, role=None),
    ]
    lines = link_tool_calls(
        add_conflicting_columns(inline_table(spark, rows * 2, LOG_SCHEMA)), TOOLS
    )
    actual = to_sorted_tuples(lines)
    assert [line[1] for line in actual] == [0, *range(13), *range(15)]
    assert list(map(outline, actual)) == [
        (None, "message", ""),
        (1, "message", "Hi"),
        (1, "message", ""),
        *((1, kind, call_id) for kind in ("call", "result") for call_id in "ad"),
        *((1, kind, call_id) for call_id in "bc" for kind in ("call", "result")),
        (1, "message", "Done"),
        (1, "call", "e"),
        (1, "result", "e"),
        (2, "message", "xxxxx"),
        (2, "call", "c", "duplicate_id", "unresolved_reference"),
        (2, "result", "c"),
        (2, "call", "a", "cycle"),
        (2, "call", "b", "cycle"),
        (2, "result", "a"),
        (2, "result", "b"),
        (2, "message", ""),
        (2, "call", "later", "$.n: type"),
        (2, "call", "c", "unknown_tool", "malformed_arguments", "duplicate_id"),
        (2, "call", None, "unknown_tool", "malformed_arguments", "unanswered"),
        (2, "result", "later", "duplicate_result"),
        (2, "result", "later", "duplicate_result"),
        (2, "result", "nobody", "orphan_result"),
        (2, "result", None, "orphan_result"),
    ]
    assert not re.search("Python|Arrow", get_physical_plan(lines))


def test_long_conversation_is_split_into_canonical_json_parts(spark, tiny_pieces):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9\\n"}],  "a": true }'
    rows = [
        make_message(1, 2 * n, f"é {n}", call(f"c{n}", arguments)) for n in range(100)
    ]
    rows += [make_tool_response(1, 2 * n + 1, f"c{n}") for n in range(100)]
    lines = link_tool_calls(inline_table(spark, rows, LOG_SCHEMA), TOOLS)
    parts = to_sorted_tuples(
        build_transcripts(lines, part_lines=120), "part", "n_lines", "n_calls", "json"
    )

    assert [part[:3] for part in parts] == [(0, 120, 40), (1, 120, 40), (2, 60, 20)]
    messages = []
    for *_, text in parts:
        json_options = {
            "sort_keys": True,
            "separators": (",", ":"),
            "ensure_ascii": False,
        }
        assert text == json.dumps(json.loads(text), **json_options)
        messages += json.loads(text)["messages"]
    assert [message["content"] for message in messages[::3]] == [
        f"é {n}" for n in range(100)
    ]
    assert messages[1]["tool_call"] == {
        "arguments": json.loads(arguments),
        "id": "c0",
        "name": "f",
    }
    assert messages[2] == {
        "content": "ok",
        "name": "f",
        "role": "tool",
        "tool_call_id": "c0",
    }


def test_handles_thousands_of_calls_in_one_message(spark):
    parallel_calls = [after(f"c{n}", "first") for n in range(20_000)]
    log_df = inline_table(
        spark,
        [make_message(1, 0, "", after("last", "c0"), call("first"), *parallel_calls)],
        LOG_SCHEMA,
    )
    call_ids = [
        outline(line)[2] for line in to_sorted_tuples(link_tool_calls(log_df, TOOLS))
    ]
    assert call_ids == [
        "",
        "first",
        *(tool_call["id"] for tool_call in parallel_calls),
        "last",
    ]


def test_handles_empty_log_without_tool_columns(spark):
    log_df = inline_table(spark, [], LOG_SCHEMA).drop("tool_calls", "tool_call_id")
    assert build_transcripts(link_tool_calls(log_df, {})).isEmpty()


def test_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": ["string", "null"], "minLength": 2, "pattern": "^[A-Z]"},
            "days": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "integer", "minimum": 1},
            },
            "unit": {"enum": ["C", 1]},
        },
    }
    cases = {
        '{"city": "Ulm", "days": [1, 2.0], "unit": 1.0}': [],
        '{"city": null}': [],
        '{"city": "u"}': ["$.city: minLength", "$.city: pattern"],
        '{"city": 12, "unit": "1"}': ["$.city: type", "$.unit: enum"],
        '{"town": 1}': ["$: required city", "$: additionalProperties"],
        '{"city": "Ulm", "days": [0, "1", null]}': [
            *("$.days: maxItems", "$.days[]: minimum", "$.days[]: type")
        ],
        "[]": ["$: type"],
        "null": ["$: type"],
        **dict.fromkeys(["", "{} {}", "{}]", "1,2", '{"a": 1, "a": 2}', None]),
    }
    value = parse(col("text"))
    result_df = inline_table(spark, enumerate(cases), "n long, text string").select(
        "n", when(value.isNotNull(), violations(value, schema))
    )
    assert to_sorted_tuples(result_df) == list(enumerate(cases.values()))


def test_schema_composition_refs_and_tuples(spark):
    schema = {
        "$defs": {
            "price": {
                "exclusiveMinimum": 0,
                "exclusiveMaximum": 100,
                "multipleOf": 0.01,
            }
        },
        "minProperties": 1,
        "maxProperties": 2,
        "properties": {
            "limit": {
                "anyOf": [{"$ref": "#/$defs/price", "type": "number"}, {"type": "null"}]
            },
            "pair": {
                "prefixItems": [{"const": "EUR"}, {"$ref": "#/$defs/price"}],
                "items": False,
            },
            "tags": {"uniqueItems": True, "items": {"not": {"const": ""}}},
            "by": {
                "oneOf": [{"items": {"type": "integer"}}, {"items": {"minimum": 5}}]
            },
        },
    }
    cases = {
        '{"limit": 19.99, "pair": ["EUR", 0.07]}': [],
        '{"limit": null, "by": [1]}': [],
        '{"limit": "$ref:a", "by": ["$ref:b"]}': [],
        '{"limit": 0, "by": [7]}': ["$.limit: anyOf", "$.by: oneOf"],
        '{"limit": "1", "by": [1.5]}': ["$.limit: anyOf", "$.by: oneOf"],
        '{"pair": ["USD", 0.005]}': ["$.pair[0]: const", "$.pair[1]: multipleOf"],
        '{"pair": ["EUR", 100, 1]}': ["$.pair[1]: exclusiveMaximum", "$.pair[]: not"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}]}': ["$.tags: uniqueItems"],
        '{"tags": [1, "1", ""]}': ["$.tags[]: not"],
        "{}": ["$: minProperties"],
        '{"a": 1, "b": 2, "c": 3}': ["$: maxProperties"],
    }
    result_df = inline_table(spark, enumerate(cases), "n long, text string").select(
        "n", violations(parse(col("text")), schema, "$ref:")
    )
    assert to_sorted_tuples(result_df) == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"items": {"patternProperties": {}}}, "patternProperties"),
        ({"items": {"$ref": "#"}}, "recursive"),
        ({"$ref": "other.json#/price"}, "no definition"),
    ],
)
def test_rejects_unsupported_schema(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        violations(parse(lit("{}")), schema)
