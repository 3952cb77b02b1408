"""Strict parsing of the providers' JSON response bodies.

A body must be exactly one standard JSON object. Duplicate keys resolve to their last value, a rate
is a finite number or a string containing one, and the timestamp is a JSON integer.

``from_json`` fails on a type mismatch, so a body is parsed with up to three strategies, each
slower and more lenient than the one before. Most bodies need only the first.

1. Parse rates as doubles.
2. Parse rates as strings, so that one invalid value does not invalidate the others.
3. Parse both members as strings, which distinguishes malformed JSON from a type mismatch. This
   also supports keys of any length.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from ratelab.functions.numbers import (
    JSON_NUMBER,
    finite_or_null,
    is_finite,
    parse_json_number,
)

# The parser's default limits would reject a valid body because of an oversized, unused member.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

STRICT_JSON_OPTIONS = UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}

BRACED_BODY_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"

# Matches the opening quote of a string that starts like a number or an object, escaped or not.
AMBIGUOUS_STRING_PATTERN = r'"(?=[-0-9{]|\\u00(?:2[dD]|3[0-9]|7[bB]))'

# Marks injected content. Generated randomly after the bodies were written, so they won't contain it.
SENTINEL = str(2**62 + secrets.randbits(62))

# The parser rejects keys over 50,000 characters, and Spark has no option to raise that limit. The
# pattern scans string by string, capturing each key that may be too long and the text before it.
LONG_KEY_CHARS = 10_000
PLACEHOLDER_KEY = f"key {SENTINEL}"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY = rf'"(?:[^"\\]|\\.){{{LONG_KEY_CHARS},}}+"(?=\s*+:)'
UP_TO_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY}){_STRING})*+)({_LONG_KEY})'


def decode_body(body: Column, member: str) -> Column:
    """Parse a body into a struct of ``well_formed``, ``epoch`` and ``rates`` (read from ``member``).

    ``rates`` is null if that member is missing or not an object. Keys whose values are not valid
    rates map to null.
    """

    def parse_as(value_type: str, to_doubles: Callable[[Column], Column]) -> Column:
        def build_result(parsed: Column) -> Column:
            rates = _build_keyed_struct(
                map_keys(parsed[member]), to_doubles(parsed[member])
            )
            return when(
                parsed.isNotNull(),
                _build_decoded_struct(lit(True), parsed["timestamp"], rates),
            )

        return _let(
            _parse_json_object(
                body, f"timestamp bigint, {member} map<string,{value_type}>"
            ),
            build_result,
        )

    def clean_rates(decoded: Column) -> Column:
        rates = _let(_deduplicate_map_keys(decoded["rates"]), _remove_overflows)
        return _build_decoded_struct(decoded["well_formed"], decoded["epoch"], rates)

    as_doubles = parse_as("double", lambda rates: rates)
    as_strings = parse_as("string", _parse_numeric_values)
    decoded = _let(
        coalesce(as_doubles, as_strings, _decode_as_text(body, member)), clean_rates
    )
    malformed_result = _build_decoded_struct(lit(False), lit(None), lit(None))
    return when(_looks_like_json_object(body), decoded).otherwise(malformed_result)


def outline_body(body: Column, member: str) -> Column:
    """Return a struct of ``epoch`` and ``has_rates``, skipping ``decode_body``'s costly rate parsing."""

    def summarize(parsed: Column, epoch_field: str, rates: str) -> Column:
        has_rates = parsed[rates].isNotNull().alias("has_rates")
        return when(
            parsed.isNotNull(), struct(parsed[epoch_field].alias("epoch"), has_rates)
        )

    fast_path = _parse_json_object(
        body, f"timestamp bigint, {member} struct<unread:string>"
    )
    summary = coalesce(
        _let(fast_path, lambda parsed: summarize(parsed, "timestamp", member)),
        _let(
            _decode_as_text(body, member),
            lambda parsed: summarize(parsed, "epoch", "rates"),
        ),
    )
    malformed_result = struct(lit(None).alias("epoch"), lit(False).alias("has_rates"))
    return when(_looks_like_json_object(body), summary).otherwise(malformed_result)


def written_values(body: Column, member: str) -> Column:
    """Extract the body's raw values, of any type, as a struct of ``time_text`` and ``rate_texts``.

    Strings are returned unquoted. The body must be an object with an object under ``member``.
    """

    def extract_raw_values(parsed: Column) -> Column:
        rates = _let(
            _values(parsed[member], lambda texts: texts), _deduplicate_map_keys
        )
        return struct(parsed["timestamp"].alias("time_text"), rates.alias("rate_texts"))

    schema = f"timestamp string, {member} string"
    return _let(
        from_json(_rewrite_long_keys(body), schema, UNLIMITED_JSON_OPTIONS),
        extract_raw_values,
    )


def _looks_like_json_object(body: Column) -> Column:
    """Check for enclosing braces to avoid costly parse exceptions on error pages and truncated bodies."""
    return (body.startswith("{") & body.endswith("}")) | body.rlike(BRACED_BODY_PATTERN)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _parse_json_object(body: Column, body_schema: str) -> Column:
    """Parse the body, returning null unless it is a single object that matches ``body_schema``.

    ``from_json`` ignores text after the first value, so the body is parsed as the middle element
    of an array. The surrounding elements use ``SENTINEL`` as their timestamp, so a body that closes
    the array early would have to contain the sentinel to be accepted.
    """

    def unwrap_body(envelope: Column) -> Column:
        items = envelope["items"]
        first_matches, last_matches = (
            get(items, i)["timestamp"].cast("string") == SENTINEL for i in (0, 2)
        )
        return when(
            envelope["failure"].isNull()
            & (size(items) == 3)
            & first_matches
            & last_matches,
            items[1],
        )

    sentinel_json = f'{{"timestamp":{SENTINEL}}}'
    wrapped_body = concat(
        lit(f'{{"items":[{sentinel_json},'), body, lit(f",{sentinel_json}]}}")
    )
    schema = f"items array<struct<{body_schema}>>, failure string"
    return _let(from_json(wrapped_body, schema, STRICT_JSON_OPTIONS), unwrap_body)


def _decode_as_text(body: Column, member: str) -> Column:
    """Decode any body as text. This strips quotes, so ambiguous strings are prefixed first."""

    def parse(text: Column) -> Column:
        def build_result(parsed: Column) -> Column:
            rates = _values(
                from_json(text, f"{member} string", UNLIMITED_JSON_OPTIONS)[member],
                _parse_numeric_values,
            )
            time_text = parsed["timestamp"]
            epoch = when(time_text.rlike(JSON_NUMBER), time_text.try_cast("bigint"))
            return _build_decoded_struct(
                parsed.isNotNull(), epoch, when(parsed[member].startswith("{"), rates)
            )

        disambiguated = regexp_replace(text, AMBIGUOUS_STRING_PATTERN, '"_')
        return _let(
            _parse_json_object(disambiguated, f"timestamp string, {member} string"),
            build_result,
        )

    return _let(_rewrite_long_keys(body), parse)


def _rewrite_long_keys(body: Column) -> Column:
    """Rewrite each ``"long key": 1`` as ``PLACEHOLDER_KEY: "long key", "": 1``; validity is unchanged."""
    rewritten = regexp_replace(body, UP_TO_LONG_KEY, f'$1"{PLACEHOLDER_KEY}":$2,""')
    return when(octet_length(body) > LONG_KEY_CHARS, rewritten).otherwise(body)


def _values(rates_json: Column, convert: Callable[[Column], Column]) -> Column:
    """Parse a JSON object string into a ``_build_keyed_struct`` result, restoring long keys.

    Both entries of a rewritten key get the original key, so it appears as a duplicate.
    """

    def restore_keys(texts: Column) -> Column:
        keys = map_keys(texts)
        values = map_values(texts)

        def resolve_key(key: Column, i: Column) -> Column:
            candidates = (
                when(get(keys, j) == PLACEHOLDER_KEY, values[j]) for j in (i, i - 1)
            )
            return coalesce(*candidates, key)

        return _build_keyed_struct(transform(keys, resolve_key), convert(texts))

    return _let(
        from_json(rates_json, "map<string,string>", UNLIMITED_JSON_OPTIONS),
        restore_keys,
    )


def _build_keyed_struct(keys: Column, parsed: Column) -> Column:
    """Pair a parsed map with the original key of each of its entries."""
    return struct(keys.alias("keys"), parsed.alias("parsed"))


def _build_decoded_struct(well_formed: Column, epoch: Column, rates: Column) -> Column:
    return struct(
        well_formed.alias("well_formed"), epoch.alias("epoch"), rates.alias("rates")
    )


def _parse_numeric_values(texts: Column) -> Column:
    return transform_values(texts, lambda _, text: parse_json_number(text))


def _remove_overflows(rates: Column) -> Column:
    """Null out rates that overflow to infinity, such as ``1e999``, rebuilding only the few affected maps."""
    values = map_values(rates)
    all_finite = _let(array_min(values), is_finite) & _let(array_max(values), is_finite)
    cleaned = transform_values(rates, lambda _, rate: finite_or_null(rate))
    return when(all_finite, rates).otherwise(cleaned)


def _deduplicate_map_keys(keyed: Column) -> Column:
    """Keep the last entry for each key, since ``from_json`` leaves duplicate keys in its maps."""

    def keep_last_per_key(entries: Column) -> Column:
        last_entries = F.filter(
            entries, lambda e, i: ~e["key"].eqNullSafe(get(entries, i + 1)["key"])
        )
        return map_from_arrays(last_entries["key"], last_entries["value"])

    keys = keyed["keys"]
    values = map_values(keyed["parsed"])
    indexed_entries = transform(
        keys,
        lambda key, i: struct(
            key.alias("key"), i.alias("place"), values[i].alias("value")
        ),
    )
    has_duplicates = array_size(array_distinct(keys)) < array_size(keys)
    deduplicated = _let(sort_array(indexed_entries), keep_last_per_key)
    return when(has_duplicates, deduplicated).otherwise(keyed["parsed"])
