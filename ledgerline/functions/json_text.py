"""Column expressions for strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    md5,
    schema_of_variant,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is a single well-formed JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array with
    a sentinel as the second element, which the parser must reach. The sentinel is the text's own digest, so the input
    cannot spoof it.
    """
    digest = md5(text)
    items = from_json(
        concat(lit("["), text, lit(',"'), digest, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(text.rlike(r"\A\s*\{") & (get(items, 1) == digest), lit(False))


def extract_first_element_string(text: Column, array_key: str, key: str) -> Column:
    """Extract `key` from the first element of a top-level array; null if it is missing or not a string.

    Only the target value is parsed as a variant for the type check, because variants reject duplicate keys at any
    depth. The JSON path lookup excludes a first element that is itself a JSON-encoded string.
    """
    first_element = get(
        from_json(text, f"`{array_key}` array<string>", _STRICT_JSON_OPTIONS)[
            array_key
        ],
        0,
    )
    value = from_json(first_element, f"`{key}` variant", _STRICT_JSON_OPTIONS)[key]
    path_exists = get_json_object(text, f"$.{array_key}[0].{key}").isNotNull()
    return when(
        path_exists & (schema_of_variant(value) == "STRING"), value.cast("string")
    )
