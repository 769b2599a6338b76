"""Strict JSON parsing for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loyalens.functions.numeric import quoted

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(
    text: Column, number_keys: Sequence[str], string_keys: Sequence[str]
) -> Column:
    """Parse the given keys into a struct. Return null unless the entire text is a single JSON object.

    Decode the fields with ``parse_json_number`` and ``parse_json_string``. Duplicate keys keep their last value.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash as a sentinel, and is accepted only if the sentinel is parsed as the second element.
    """
    fields = [f"{quoted(name)} string" for name in number_keys] + [
        f"{quoted(name)} variant" for name in string_keys
    ]
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{', '.join(fields)}, _seal bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(pair: Column) -> Column:
        return F.when(F.get(pair, 1)["_seal"] == sentinel, F.get(pair, 0))

    # Transform a single-element array so the JSON is parsed only once, although unwrap references it twice.
    return F.transform(F.array(parsed), unwrap)[0]


def parse_json_number(field: Column) -> Column:
    """Parse a finite JSON number, or a string containing exactly one, as a double. Return null otherwise."""
    number = F.when(field.rlike(_JSON_NUMBER_PATTERN), field.cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_json_string(field: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
