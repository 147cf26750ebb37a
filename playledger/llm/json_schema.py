"""Validate JSON values against a JSON Schema using Spark column expressions on the variant type."""

import json
from collections.abc import Mapping
from functools import partial, reduce
from operator import getitem
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    rint,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from playledger.llm.columns import let

Schema = Mapping[str, Any]

_ANNOTATIONS = {
    *("$schema", "$comment", "$defs", "definitions", "title", "description", "default"),
    *("examples", "format", "deprecated", "readOnly", "writeOnly", "discriminator"),
}
_KEYWORDS = {
    *("type", "enum", "const", "$ref", "allOf", "anyOf", "oneOf", "not"),
    *("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf"),
    *("minLength", "maxLength", "pattern"),
    *("items", "prefixItems", "minItems", "maxItems", "uniqueItems"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "minProperties",
        "maxProperties",
    ),
}

# Relative tolerance for treating a quotient as an integer: decimal fractions are inexact in binary.
_INTEGER_TOLERANCE = 1e-14

# Patterns that identify a JSON type from the first character of its serialized text.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
}


def parse(text: Column) -> Column:
    """Parse text as a variant; null unless it is exactly one JSON value without duplicate keys.

    `to_json` of a variant is canonical: no whitespace, and keys sorted at every depth.
    """
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    wrapped = try_parse_json(concat(lit("["), text, lit(',"\\u0003"]')))
    return let(
        try_variant_get(wrapped, "$", "array<variant>"),
        lambda values: when(
            (size(values) == 2) & (get(values, 1).cast("string") == "\x03"),
            get(values, 0),
        ),
    )


def violations(value: Column, schema: Schema, wildcard: str | None = None) -> Column:
    """Return a variant's schema violations, each as `<path>: <keyword>`. A SQL null has none.

    A string that starts with `wildcard` is a placeholder for an unresolved value and passes.
    Raises `ValueError` if the schema has an unsupported keyword, or a `$ref` that is recursive or
    points outside the schema.
    """
    return _validate_value(value, _expand_schema(schema, schema), wildcard, "$")


def _expand_schema(
    schema: Schema | bool, root: Schema, trail: tuple[str, ...] = ()
) -> Schema:
    """Inline the schema's references and convert boolean subschemas to their object form."""
    if isinstance(schema, bool):
        return {} if schema else {"not": {}}
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords {sorted(unsupported)}")

    expand = partial(_expand_schema, root=root, trail=trail)
    expanded = dict(schema)
    for keyword, value in schema.items():
        if keyword in ("items", "not") or (keyword == "additionalProperties" and value):
            expanded[keyword] = expand(value)
        elif keyword in ("allOf", "anyOf", "oneOf", "prefixItems"):
            expanded[keyword] = list(map(expand, value))
        elif keyword == "properties":
            expanded[keyword] = {
                name: expand(subschema) for name, subschema in value.items()
            }
    if (pointer := expanded.pop("$ref", None)) is not None:
        if pointer in trail:
            raise ValueError(f"the reference {pointer} is recursive")
        target = _expand_schema(
            _resolve_pointer(pointer, root), root, (*trail, pointer)
        )
        expanded["allOf"] = [*expanded.get("allOf", ()), target]
    return expanded


def _resolve_pointer(pointer: str, root: Schema) -> Schema | bool:
    segments = (
        segment.replace("~1", "/").replace("~0", "~") for segment in pointer.split("/")
    )
    try:
        return reduce(getitem, segments, {"#": root})
    except (KeyError, TypeError):
        raise ValueError(
            f"the reference {pointer} names no definition of the schema"
        ) from None


def _validate_value(
    value: Column, schema: Schema, wildcard: str | None, path: str
) -> Column:
    def collect_errors(variant: Column, text: Column) -> Column:
        checks = _check_keywords(variant, text, schema) + _check_combinators(
            variant, text, schema, wildcard
        )
        messages = (
            when(~is_valid, f"{path}: {keyword}") for keyword, is_valid in checks
        )
        errors = [array_compact(array(*messages).cast("array<string>"))]
        errors += [
            _validate_value(variant, subschema, wildcard, path)
            for subschema in schema.get("allOf", ())
        ]
        errors += _validate_items(
            _cast_if_type(variant, text, "array"), schema, wildcard, path
        )
        errors += _validate_fields(
            _cast_if_type(variant, text, "object"), schema, wildcard, path
        )

        is_placeholder = text.startswith(f'"{wildcard}') if wildcard else lit(False)
        all_errors = array_distinct(flatten(array_compact(array(*errors))))
        return when(text.isNotNull() & ~is_placeholder, all_errors).otherwise(array())

    return let(
        value,
        lambda variant: let(
            to_json(variant), lambda text: collect_errors(variant, text)
        ),
    )


def _validate_items(
    items: Column, schema: Schema, wildcard: str | None, path: str
) -> list[Column]:
    prefix_schemas = schema.get("prefixItems", ())
    errors = [
        _validate_value(get(items, i), subschema, wildcard, f"{path}[{i}]")
        for i, subschema in enumerate(prefix_schemas)
    ]
    if "items" in schema:
        remaining_items = F.filter(items, lambda _, i: i >= len(prefix_schemas))
        errors.append(
            _validate_each(remaining_items, schema["items"], wildcard, f"{path}[]")
        )
    return errors


def _validate_fields(
    fields: Column, schema: Schema, wildcard: str | None, path: str
) -> list[Column]:
    properties = schema.get("properties", {})
    errors = [
        _validate_value(fields[n], subschema, wildcard, f"{path}.{n}")
        for n, subschema in properties.items()
    ]
    if additional_schema := schema.get("additionalProperties"):
        additional_values = map_values(
            map_filter(fields, lambda name, _: ~name.isin(*properties))
        )
        errors.append(
            _validate_each(additional_values, additional_schema, wildcard, f"{path}.*")
        )
    return errors


def _validate_each(
    values: Column, schema: Schema, wildcard: str | None, path: str
) -> Column:
    return flatten(
        transform(values, lambda item: _validate_value(item, schema, wildcard, path))
    )


def _check_combinators(
    value: Column, text: Column, schema: Schema, wildcard: str | None
) -> list[tuple[str, Column]]:
    """Check `anyOf`, `oneOf` and `not` by counting the subschemas that the value matches.

    A placeholder matches any schema, so a value containing one is allowed to match too many.
    """

    def count_matches(subschemas: list[Schema]) -> Column:
        error_counts = array(
            *(
                size(_validate_value(value, subschema, wildcard, ""))
                for subschema in subschemas
            )
        )
        return size(F.filter(error_counts, lambda count: count == 0))

    has_placeholder = text.contains(f'"{wildcard}') if wildcard else lit(False)
    validators = {
        "anyOf": lambda subschemas: count_matches(subschemas) > 0,
        "oneOf": lambda subschemas: let(
            count_matches(subschemas), lambda n: (n == 1) | (has_placeholder & (n > 1))
        ),
        "not": lambda subschema: has_placeholder | (count_matches([subschema]) == 0),
    }
    return [
        (name, validate(schema[name]))
        for name, validate in validators.items()
        if name in schema
    ]


def _cast_if_type(value: Column, text: Column, json_type: str) -> Column:
    """Cast the value to the corresponding Spark type if it is of `json_type`, else return null."""
    spark_types = {
        "object": "map<string,variant>",
        "array": "array<variant>",
        "number": "double",
    }
    cast_value = try_variant_get(value, "$", spark_types.get(json_type, json_type))
    return when(text.rlike(_TYPE_PREFIX_PATTERNS[json_type]), cast_value)


def _check_keywords(
    value: Column, text: Column, schema: Schema
) -> list[tuple[str, Column]]:
    """Check each keyword against the value itself; the result is null where it does not apply."""
    number = _cast_if_type(value, text, "number")
    string = _cast_if_type(value, text, "string")
    n_items = array_size(_cast_if_type(value, text, "array"))
    keys = map_keys(_cast_if_type(value, text, "object"))

    def has_type(json_types: str | list[str]) -> Column:
        is_integer = coalesce(number % 1 == 0, lit(False))
        type_names = [json_types] if isinstance(json_types, str) else json_types
        matches = (
            is_integer if name == "integer" else text.rlike(_TYPE_PREFIX_PATTERNS[name])
            for name in type_names
        )
        return array_max(array(*matches))

    def to_canonical_json(literal: Any) -> Column:
        return to_json(parse_json(lit(json.dumps(literal))))

    def is_multiple(divisor: float) -> Column:
        return let(
            number / divisor,
            lambda q: F.abs(q - rint(q)) <= _INTEGER_TOLERANCE * F.abs(q),
        )

    def has_unique_items(required: bool) -> Column:
        serialized_items = transform(
            _cast_if_type(value, text, "array"), lambda item: to_json(item)
        )
        return (
            array_size(array_distinct(serialized_items)) == n_items
            if required
            else lit(True)
        )

    validators = {
        "type": has_type,
        "enum": lambda choices: text.isin(*map(to_canonical_json, choices)),
        "const": lambda expected: text == to_canonical_json(expected),
        "minimum": lambda bound: number >= bound,
        "maximum": lambda bound: number <= bound,
        "exclusiveMinimum": lambda bound: number > bound,
        "exclusiveMaximum": lambda bound: number < bound,
        "multipleOf": is_multiple,
        "minLength": lambda bound: length(string) >= bound,
        "maxLength": lambda bound: length(string) <= bound,
        "pattern": string.rlike,
        "minItems": lambda bound: n_items >= bound,
        "maxItems": lambda bound: n_items <= bound,
        "uniqueItems": has_unique_items,
        "minProperties": lambda bound: array_size(keys) >= bound,
        "maxProperties": lambda bound: array_size(keys) <= bound,
    }
    checks = [
        (name, validate(schema[name]))
        for name, validate in validators.items()
        if name in schema
    ]
    checks += [
        (f"required {n}", array_contains(keys, n)) for n in schema.get("required", ())
    ]
    if schema.get("additionalProperties") is False:
        all_keys_declared = forall(
            keys, lambda name: name.isin(*schema.get("properties", ()))
        )
        checks.append(("additionalProperties", all_keys_declared))
    return checks
