"""Strict parsing of JSON Lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    from_json,
    get,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_like,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SHORT_UNICODE_ESCAPE = r"\\(?<!\\\\)(?:\\\\)*+u(?![0-9a-fA-F]{4})"


def parse_object(line: Column | str, members: tuple[str, ...]) -> Column:
    """Parse the given members into a struct of strings, or return null if the line is not exactly one JSON object.

    Spark's parser stops after the first value, so it would accept ``{...} junk`` or two concatenated records.
    To detect these, the line is wrapped in an array between two sentinels derived from its hash. The sentinels
    parse as the first and last of three elements only if the line is a single complete value.
    """
    line_hash = xxhash64(line).cast("string")
    sentinel = concat(lit(f'{{"{members[0]}":"'), line_hash, lit('"}'))
    wrapped = concat(
        lit('{"values":['), sentinel, lit(","), line, lit(","), sentinel, lit("]}")
    )
    fields = ", ".join(f"`{member}`: string" for member in members)
    # The parser continues past some errors inside a value and reports them only in the corrupt record column.
    options = {**_STANDARD_JSON, "columnNameOfCorruptRecord": "fault"}
    parsed = from_json(
        wrapped, f"struct<values: array<struct<{fields}>>, fault: string>", options
    )

    def extract_valid_object(result: Column) -> Column:
        values = result["values"]
        has_start, has_end = (
            get(values, index)[members[0]] == line_hash for index in (0, 2)
        )
        return when(
            result["fault"].isNull() & (size(values) == 3) & has_start & has_end,
            get(values, 1),
        )

    # Bind the parsed value to a lambda variable so each line is parsed once, however often it is referenced.
    return when(
        ~_has_invalid_unicode_escape(line),
        transform(array(parsed), extract_valid_object)[0],
    )


def _has_invalid_unicode_escape(line: Column | str) -> Column:
    """Detect malformed Unicode escapes that Spark accepts because it reads some non-ASCII characters as hex digits."""
    needs_check = contains(line, lit("\\u")) & (octet_length(line) > length(line))
    return needs_check & regexp_like(line, lit(_SHORT_UNICODE_ESCAPE))


def member_types(line: Column | str) -> Column:
    """Return the top-level members of a JSON object as an array of ``(member, json_type)``."""
    # "12" and 12 are identical once parsed as strings, so prefix every JSON string to tell them apart.
    prefixed = regexp_replace(line, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    members = map_entries(from_json(prefixed, "map<string, string>", _STANDARD_JSON))

    def infer_member_type(member: Column) -> Column:
        value = member["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
            .otherwise("decimal")
        )
        return struct(
            substr(member["key"], lit(2)).alias("member"), json_type.alias("json_type")
        )

    return transform(members, infer_member_type)
