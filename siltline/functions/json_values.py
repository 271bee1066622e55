"""SQL expressions for strict JSON parsing and for inspecting the resulting variant values."""

from __future__ import annotations

# Spark's parser fails on JSON nested deeper than this.
MAX_DEPTH = 999


def _is_flat_object(text: str) -> str:
    """True if the only closing brace is the last character, so that nothing can follow the object."""
    return f"(startswith({text}, '{{') AND octet_length(substring_index({text}, '}}', 1)) = octet_length({text}) - 1)"


def _sentinel(text: str) -> str:
    return f"string(xxhash64({text}))"


def parse_with_sentinel(text: str) -> str:
    """Parse JSON with a sentinel to detect trailing content; use :func:`unwrap_parsed` to extract the value.

    ``try_parse_json`` stops after the first value and ignores the rest. The text is therefore wrapped in an
    array with its hash as a sentinel, which is parsed as the second element only if the text was a single value.
    """
    return f"try_parse_json(if({_is_flat_object(text)}, {text}, concat('[', {text}, ',', {_sentinel(text)}, ']')))"


def _is_fully_parsed(parsed: str, text: str) -> str:
    has_sentinel = f"try_variant_get({parsed}, '$[1]', 'string') <=> {_sentinel(text)}"
    return f"({parsed} IS NOT NULL AND ({_is_flat_object(text)} OR {has_sentinel}))"


def unwrap_parsed(parsed: str, text: str) -> str:
    """Extract the value from a :func:`parse_with_sentinel` result; null unless the text was exactly one value."""
    value = f"if({_is_flat_object(text)}, {parsed}, try_variant_get({parsed}, '$[0]', 'variant'))"
    return f"if({_is_fully_parsed(parsed, text)}, {value}, NULL)"


def parse_json(text: str) -> str:
    """Parse text into a variant; null unless it is exactly one JSON value with no duplicate object keys.

    Projections evaluate the repeated parse only once. Filters and generators do not: see ``with_parsed_json``.
    """
    return unwrap_parsed(parse_with_sentinel(text), text)


def is_valid_json(text: str) -> str:
    """True if :func:`parse_json` would return a value. Parses only once, wherever the expression is used."""
    has_sentinel = f"try_variant_get({parse_with_sentinel(text)}, '$[1]', 'string') <=> {_sentinel(text)}"
    return f"if({_is_flat_object(text)}, try_parse_json({text}) IS NOT NULL, {has_sentinel})"


def count_opening_brackets(text: str) -> str:
    """Count the opening brackets and braces in JSON text, an upper bound on its nesting depth."""
    return f"(octet_length({text}) - octet_length(replace(replace({text}, '['), '{{')))"


def is_too_deep(text: str) -> str:
    """True if the brackets outside strings are balanced but exceed the parser's maximum nesting depth."""
    brackets = rf"""split(regexp_replace({text}, r'(?s)"(?:[^"\\]++|\\.)*+"|[^\[\]{{}}]', ''), '')"""
    delta = "if(bracket IN ('[', '{'), 1, -1)"
    merge = f"(at, bracket) -> struct(at.level + {delta} AS level, greatest(at.deepest, at.level) AS deepest)"
    finish = f"at -> at.level = 0 AND at.deepest > {MAX_DEPTH}"
    exceeds_max_depth = (
        f"aggregate({brackets}, struct(0 AS level, 0 AS deepest), {merge}, {finish})"
    )
    return f"({count_opening_brackets(text)} > {MAX_DEPTH} AND {exceeds_max_depth})"


def as_object(value: str) -> str:
    """Cast a JSON object to a map of variants; null for any other value."""
    return f"try_variant_get({value}, '$', 'map<string,variant>')"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other value."""
    return f"try_variant_get({value}, '$', 'array<variant>')"


def as_text(value: str) -> str:
    """Return a string's content, or compact JSON for any other value; null for JSON null."""
    return f"try_variant_get({value}, '$', 'string')"


def entry_count(value: str) -> str:
    """Count the top-level keys or elements; null for a scalar."""
    return f"coalesce(array_size(map_keys({as_object(value)})), array_size({as_array(value)}))"


def entry_count_or_zero(value: str) -> str:
    """Count the top-level keys or elements; 0 for a scalar and null for SQL NULL."""
    return f"if({value} IS NULL, NULL, coalesce({entry_count(value)}, 0))"


def is_non_empty(value: str) -> str:
    """True for an object or array with at least one entry, otherwise false."""
    return f"coalesce({entry_count(value)} > 0, false)"


def is_non_empty_text(text: str) -> str:
    """Like :func:`is_non_empty`, for JSON text whose parsed value is not needed."""
    has_first_entry = rf"{text} RLIKE r'\A\s*+[\[{{]\s*+[^\]}}]'"
    return f"coalesce({has_first_entry} AND {is_valid_json(text)}, false)"


def json_type(value: str) -> str:
    """Return a value's JSON type: object, array, string, boolean, null or number."""
    # The two casts inspect only the top level. Inferring a container's schema would traverse all its contents.
    scalar_types = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    return f"""CASE
        WHEN try_variant_get({value}, '$', 'struct<>') IS NOT NULL THEN 'object'
        WHEN try_variant_get({value}, '$', 'array<struct<>>') IS NOT NULL THEN 'array'
        WHEN {value} IS NOT NULL THEN coalesce({scalar_types}[schema_of_variant({value})], 'number')
    END"""
