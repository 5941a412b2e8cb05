"""Strict JSON parsing that requires the entire input to be a single well-formed value.

`from_json` stops after the first value and ignores trailing content. To detect this, the input is
parsed as the first element of an array whose second element is a sentinel, the hash of the input.
The sentinel ends up in second position only if the input is exactly one complete value. The parser
also tolerates some errors inside a value, which are only visible in the corrupt-record column.

Fields whose JSON type matters are declared as variants. Declared as strings, numbers would be
parsed as doubles and lose precision; declared as decimals, "87,5" would be read as 875.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cauris.functions.columns import ColumnLike, as_column
from cauris.schemas import MONEY

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?\z"


def _parse_with_sentinel(
    text: ColumnLike,
    element_type: str,
    sentinel_template: str,
    *sentinel_path: str | int,
) -> Column:
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    prefix, suffix = sentinel_template.split("#")
    wrapped = F.concat(
        F.lit('{"_pair":['), text, F.lit(f",{prefix}"), sentinel, F.lit(suffix + "]}")
    )

    def unwrap(parsed: Column) -> Column:
        pair = parsed["_pair"]
        parsed_sentinel = F.get(pair, 1)
        for key in sentinel_path:
            parsed_sentinel = (
                F.get(parsed_sentinel, key)
                if isinstance(key, int)
                else parsed_sentinel[key]
            )
        sentinel_matches = (F.size(pair) == 2) & (
            parsed_sentinel.cast("string") == sentinel
        )
        return F.when(parsed["_corrupt"].isNull() & sentinel_matches, F.get(pair, 0))

    # Bind the result to a lambda variable so the text is parsed once, not once per reference.
    parse_result = F.from_json(
        wrapped, f"_pair array<{element_type}>, _corrupt string", _STRICT_JSON_OPTIONS
    )
    return F.get(F.transform(F.array(parse_result), unwrap), 0)


def quote_inexact_numbers(text: ColumnLike, keys: Sequence[str]) -> Column:
    """Quote the numbers under `keys` that a variant cannot represent exactly.

    This covers numbers with an exponent or ten or more decimals, which may be stored as doubles.
    """
    if not keys:
        return as_column(text)
    key_pattern = rf'"(?:{"|".join(map(re.escape, keys))})"\s*:\s*'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d{10,}+)"
    return F.regexp_replace(
        text, rf"({key_pattern})({number_pattern})(?=\s*[,}}])", '$1"$2"'
    )


def parse_object(text: ColumnLike, fields: str) -> Column:
    """Parse a JSON object into a struct of `fields`, or return null for any other input."""
    return _parse_with_sentinel(
        text, f"struct<{fields}, _seal: string>", '{"_seal":"#"}', "_seal"
    )


def parse_objects(text: ColumnLike, fields: str) -> Column:
    """Parse a JSON array of objects with the given `fields`, or return null for any other input."""
    return _parse_with_sentinel(
        text, f"array<struct<{fields}, _seal: string>>", '[{"_seal":"#"}]', 0, "_seal"
    )


def parse_array(text: ColumnLike) -> Column:
    """Parse a JSON array into an array of variants, or return null for any other input."""
    return _parse_with_sentinel(text, "array<variant>", '["#"]', 0)


def is_json(text: ColumnLike) -> Column:
    """Check whether the text is a single well-formed JSON value of any type. Never returns null."""
    is_json_null = as_column(text).rlike(r"\A[ \t\r\n]*null[ \t\r\n]*\z")
    return _parse_with_sentinel(
        text, "string", '"#"'
    ).isNotNull() | is_json_null.eqNullSafe(True)


def is_json_array(text: ColumnLike) -> Column:
    """Check whether the text is a JSON array, assuming it is well-formed JSON."""
    return as_column(text).rlike(r"\A\s*\[")


def _is_json_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"


def as_text(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(_is_json_string(variant), variant.cast("string"))


def parse_number(text: Column, data_type: str = MONEY.simpleString()) -> Column:
    """Parse a JSON number string as `data_type`, or return null if invalid or out of range."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def as_number(variant: Column, data_type: str = MONEY.simpleString()) -> Column:
    """Return the variant's value if it is an unquoted JSON number fitting the type, else null."""
    return F.when(
        ~_is_json_string(variant), parse_number(variant.cast("string"), data_type)
    )
