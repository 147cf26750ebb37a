"""Convert chat logs with tool use into ordered, validated and canonical training transcripts.

A log has one row per message: `conv_id`, `turn`, `role` and `text`. A message that calls tools
lists them in `tool_calls`, each with an `id`, a `name` and its `arguments` as a JSON string. A
result references its call through `tool_call_id`. An argument `"$ref:<id>"` refers to the result
of another call.

Logs store results in arrival order. This module joins each result to its call and sorts each
message's calls into topological layers: first the calls with no dependencies and their results,
then the calls that depend only on those, and so on. Only Spark SQL functions run on executors, and
no step requires a whole conversation to fit in one row or task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    forall,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from playledger.llm import json_schema
from playledger.llm.columns import let, null_to_empty
from playledger.llm.joins import lookup_join
from playledger.operators.ordered import nearest, group_and_sort, total
from playledger.sources.scratch import stage

REFERENCE_PREFIX = "$ref:"
CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"
MAX_LINES_PER_PART = 1_024

_REFERENCE_PATTERN = r'(?<!\\)"\$ref:([^"\\]++)"(?!\s*+:)'
_TEXT, _CALL, _RESULT = range(3)
_POSITION_COLUMNS = (
    "turn",
    "message",
    "layer",
    "phase",
    "slot",
    "own_turn",
    "own_message",
)
_CYCLE_LAYER = 2**31 - 1


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, json_schema.Schema]
) -> DataFrame:
    """Join tool results to their calls and return one row per message, call and result.

    The output columns are `conv_id`, `position` (zero-based), `kind`, `faults` and `json`.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments. Invalid rows are kept,
    with their errors listed in `faults`: `unknown_tool`, `malformed_arguments`, a violated schema
    keyword, `unanswered`, `duplicate_id`, `cycle`, `unresolved_reference` (no matching call in the
    same message or an earlier turn), `orphan_result` or `duplicate_result`. An orphan result stays
    at its own turn, a result for a duplicate id follows the first call with that id, and calls in
    or downstream of a cycle sort last.

    Duplicate rows count once. Null text becomes an empty string, a null role becomes `unknown`,
    null turns sort first, and rows with a null `conv_id` form one conversation. Messages within a
    turn are ordered by their hash. A log without the two tool columns is treated as having no
    calls, and extra columns are ignored.
    """
    log = _normalise_messages(messages)
    calls = stage(_extract_calls(log))
    is_result = isnotnull("call_id") | (col("role") == "tool")
    results = log.where(is_result)
    references = calls.select(
        "conv_id", "turn", "message", explode("outside").alias("call_id")
    )
    links = _build_call_links(calls, results, references)

    message_content = struct(col("text").alias("content"), "role")
    line_dfs = (
        log.where(~is_result).select(*_line_columns("", _TEXT, [], message_content)),
        _build_call_lines(calls, links, tool_schemas),
        _build_result_lines(results, links),
    )
    sort_key = struct(*_POSITION_COLUMNS)
    ordered = (
        group_and_sort(
            stage(reduce(DataFrame.union, line_dfs)), ["conv_id"], _POSITION_COLUMNS
        )
        .earlier(previous=nearest(sort_key))
        .where(~sort_key.eqNullSafe(col("previous")))
        .earlier(before=total(lit(1)))
    )
    return ordered.rows.select(
        "conv_id",
        coalesce("before", lit(0)).alias("position"),
        get(lit(["message", "call", "result"]), "phase").alias("kind"),
        "faults",
        "json",
    )


def build_transcripts(
    lines: DataFrame, part_lines: int = MAX_LINES_PER_PART
) -> DataFrame:
    """Aggregate `link_tool_calls` output into `{"messages":[...]}` JSON, with counts and faults.

    Conversations longer than `part_lines` lines are split into multiple rows, numbered by `part`.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    faults = sort_array(array_distinct(flatten(collect_set("faults"))))
    return lines.groupBy(
        "conv_id", floor(col("position") / part_lines).alias("part")
    ).agg(
        count("*").alias("n_lines"),
        count_if(col("kind") == "call").alias("n_calls"),
        array_join(faults, "; ").alias("faults"),
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "json"
        ),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    def column_or_null(name: str, data_type: str) -> Column:
        return col(name) if name in messages.columns else lit(None).cast(data_type)

    calls = transform(
        column_or_null("tool_calls", CALLS_TYPE),
        lambda call: struct(
            *(call[name].alias(name) for name in ("id", "name", "arguments"))
        ),
    )
    return messages.select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        null_to_empty("text").alias("text"),
        calls.cast(CALLS_TYPE).alias("calls"),
        column_or_null("tool_call_id", "string").cast("string").alias("call_id"),
    ).withColumn("message", xxhash64("role", "text", "calls", "call_id"))


def _extract_calls(log: DataFrame) -> DataFrame:
    """Explode messages into one row per call.

    `slot` is the call's index in its message, `layer` is its topological layer, and `outside`
    lists the ids it references outside that message.
    """
    # Use a generator (explode) so that Spark doesn't recompute the id array for every reference.
    log = log.withColumn("ids", explode(array(col("calls")["id"])))
    ids = col("ids")
    references = transform(
        "calls",
        lambda call: regexp_extract_all(
            null_to_empty(call["arguments"]), lit(_REFERENCE_PATTERN)
        ),
    )

    def resolve_slots(ref_ids: Column) -> Column:
        slots = transform(ref_ids, lambda ref: array_position(ids, ref).cast("int") - 1)
        return F.filter(slots, lambda slot: slot >= 0)

    def find_external_refs(ref_ids: Column) -> Column:
        return array_distinct(
            F.filter(ref_ids, lambda ref: array_position(ids, ref) == 0)
        )

    internal_deps = transform(references, resolve_slots)
    external_refs = transform(references, find_external_refs)
    zipped = arrays_zip(
        "calls",
        _topological_layers(internal_deps).alias("layer"),
        external_refs.alias("outside"),
    )
    return log.select(
        "conv_id", "turn", "message", posexplode(zipped).alias("slot", "of")
    ).select(
        *("conv_id", "turn", "message", "slot"),
        *("of.calls.name", "of.calls.arguments", "of.outside"),
        col("of.calls.id").alias("call_id"),
        coalesce("of.layer", lit(_CYCLE_LAYER)).alias("layer"),
    )


def _topological_layers(dependencies: Column) -> Column:
    """Return the layer of each call in a message: the pass of Kahn's algorithm that resolves it."""

    def compute_layers(graph: Column) -> Column:
        def update_layers(layers: Column, depth: Column) -> Column:
            def assign_layer(layer: Column, deps: Column) -> Column:
                is_ready = forall(deps, lambda slot: layers[slot].isNotNull())
                return coalesce(layer, when(is_ready, depth))

            return zip_with(layers, graph, assign_layer)

        initial_layers = transform(graph, lambda _: lit(None).cast("int"))
        # Each edge in a chain needs its own dependent and dependency, so both counts bound depth.
        n_dependents = size(F.filter(graph, lambda deps: size(deps) > 0))
        max_depth = least(n_dependents, size(array_distinct(flatten(graph))))
        return aggregate(sequence(lit(0), max_depth), initial_layers, update_layers)

    return let(dependencies, compute_layers)


def _call_key() -> Column:
    return struct("conv_id", "call_id")


def _build_call_links(
    calls: DataFrame, results: DataFrame, references: DataFrame
) -> DataFrame:
    """Build a lookup table of the first call and first result per call id, with duplicate flags.

    Each side is pre-aggregated to one row per id, so duplicate ids cannot cause join fan-out.
    """

    def aggregate_by_id(df: DataFrame, alias: str, *order_cols: str) -> DataFrame:
        first = F.min(struct(*order_cols))
        last = F.max(struct(*order_cols))
        summary = struct(first.alias("first"), (first != last).alias("several"))
        grouped = df.where(isnotnull("call_id")).groupBy(_call_key().alias("key"))
        return grouped.agg(summary.alias(alias))

    calls_by_id = aggregate_by_id(
        calls, "call", "turn", "message", "layer", "slot", "name"
    )
    results_by_id = aggregate_by_id(results, "result", "turn", "message")
    key_dfs = (
        df.select(_call_key().alias("key")) for df in (calls, results, references)
    )
    key_counts = (
        reduce(DataFrame.union, key_dfs).groupBy("key").agg(count("*").alias("n_rows"))
    )
    joined = key_counts.join(calls_by_id.hint("shuffle_hash"), "key", "left")
    return stage(joined.join(results_by_id.hint("shuffle_hash"), "key", "left"))


def _build_call_lines(
    calls: DataFrame, links: DataFrame, tool_schemas: Mapping[str, json_schema.Schema]
) -> DataFrame:
    position_key = struct("conv_id", "turn", "message", "slot")
    external_refs = lookup_join(
        calls.withColumn("call_id", explode("outside")), _call_key(), links, "link"
    )
    unresolved = stage(
        external_refs.where(
            ~coalesce(col("link.call.first.turn") < col("turn"), lit(False))
        )
        .groupBy(position_key.alias("key"))
        .agg(count("*").alias("n_rows"))
    )

    parsed_args = col("parsed")
    violations_by_tool = (
        when(
            col("name") == name,
            json_schema.violations(parsed_args, schema, REFERENCE_PREFIX),
        )
        for name, schema in tool_schemas.items()
    )
    faults = [
        coalesce(*violations_by_tool, lit(["unknown_tool"])),
        _fault_when("malformed_arguments", parsed_args.isNull()),
        _fault_when("unanswered", isnull("link.result")),
        _fault_when("duplicate_id", col("link.call.several")),
        _fault_when("cycle", col("layer") == _CYCLE_LAYER),
        _fault_when("unresolved_reference", isnotnull("unresolved")),
    ]
    call = struct(
        coalesce(parsed_args, col("arguments").cast("variant")).alias("arguments"),
        col("call_id").alias("id"),
        "name",
    )
    content = struct(lit("assistant").alias("role"), call.alias("tool_call"))
    return (
        lookup_join(
            lookup_join(calls, _call_key(), links, "link"),
            position_key,
            unresolved,
            "unresolved",
        )
        .withColumn("parsed", json_schema.parse(col("arguments")))
        .select(*_line_columns("", _CALL, faults, content))
    )


def _build_result_lines(results: DataFrame, links: DataFrame) -> DataFrame:
    orphan_fallback = struct(
        "turn",
        "message",
        *(lit(0).alias(name) for name in ("layer", "slot")),
        lit(None).cast("string").alias("name"),
    )
    faults = [
        _fault_when("orphan_result", isnull("link.call")),
        _fault_when("duplicate_result", col("link.result.several")),
    ]
    content = struct(
        col("text").alias("content"),
        col("call.name").alias("name"),
        lit("tool").alias("role"),
        col("call_id").alias("tool_call_id"),
    )
    return (
        lookup_join(results, _call_key(), links, "link")
        .withColumn("call", coalesce("link.call.first", orphan_fallback))
        .select(*_line_columns("call.", _RESULT, faults, content))
    )


def _fault_when(name: str, condition: Column) -> Column:
    return when(condition, lit([name]))


def _line_columns(
    prefix: str, phase: int, faults: list[Column], content: Column
) -> list[Column]:
    """Build a transcript line's columns, taking its sort key from the columns under `prefix`.

    The fields of `content` must already be in alphabetical order to produce sorted JSON keys.
    """
    turn, message, layer, slot = (
        col(prefix + n) for n in ("turn", "message", "layer", "slot")
    )
    if phase == _TEXT:
        layer = slot = lit(0)
    sort_key = (turn, message, layer, lit(phase), slot, col("turn"), col("message"))
    return [
        col("conv_id"),
        *(value.alias(name) for name, value in zip(_POSITION_COLUMNS, sort_key)),
        flatten(array_compact(array(*faults).cast("array<array<string>>"))).alias(
            "faults"
        ),
        to_json(content, {"ignoreNullFields": "false"}).alias("json"),
    ]
