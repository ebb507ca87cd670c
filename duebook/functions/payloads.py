"""Parse a JSON payload into a map of its top-level fields as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    btrim,
    col,
    concat,
    exists,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches parsed values that the parser may have normalised: nested values, decimals and -0.
_NORMALIZED_VALUE_PATTERN = r'\A(?:[\[{]|-?[0-9]+\.|0\z|"-?Infinity)'
# Tokenises valid JSON into strings, brackets, separators and the text between them.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:]++'


def with_payload_fields(df: DataFrame) -> DataFrame:
    """Add ``fields``, a map from name to text; null unless ``payload`` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array with a checksum sentinel, which must parse as the second and last element.
    """
    payload = col("payload")
    parsed = col("fields")
    checksum = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"seal":"'), checksum, lit('"}]'))
    elements = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    is_valid = (size(parsed) == 2) & (get(parsed, 1)["seal"] == checksum)
    fields = when(is_valid, _restore_raw_values(get(parsed, 0), payload))
    # Exploding a single-element array stops Spark from inlining the parse into downstream filters.
    return df.withColumn("fields", elements).withColumn(
        "fields", explode(array(fields))
    )


def _extract_raw_values(payload: Column) -> Column:
    """Return the raw text of each top-level value in a valid JSON object, however deeply nested."""

    def scan_token(state: Column, token: Column) -> Column:
        end = state.end + octet_length(token)
        is_delimiter = (state.depth == 1) & token.isin(":", ",", "}")
        offsets = when(is_delimiter, array_append(state.marks, end)).otherwise(
            state.marks
        )
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        return struct(
            (state.depth + depth_delta).alias("depth"),
            end.alias("end"),
            offsets.alias("marks"),
        )

    def slice_values(state: Column) -> Column:
        def slice_value(colon_offset: Column, field_index: Column) -> Column:
            length = state.marks[2 * field_index + 1] - colon_offset - 1
            raw_value = (
                payload.cast("binary").substr(colon_offset + 1, length).cast("string")
            )
            return btrim(raw_value, lit(" \t\r\n"))

        colons = F.filter(
            state.marks, lambda _, i: (i % 2 == 0) & (i + 1 < size(state.marks))
        )
        return transform(colons, slice_value)

    initial_state = expr(
        "struct(0 AS depth, 0 AS end, cast(array() AS array<int>) AS marks)"
    )
    return aggregate(
        regexp_extract_all(payload, lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
        slice_values,
    )


def _restore_raw_values(fields: Column, payload: Column) -> Column:
    """Undo the parser's normalisation of numbers and nested values, such as ``1.50`` to ``1.5``."""

    def restore_fields(raw_values: Column) -> Column:
        def restore_value(name: Column, parsed: Column) -> Column:
            raw = get(
                raw_values, (array_position(map_keys(fields), name) - 1).cast("int")
            )
            return when(parsed.isNotNull() & ~raw.startswith('"'), raw).otherwise(
                parsed
            )

        return transform_values(fields, restore_value)

    needs_restore = exists(
        map_values(fields), lambda parsed: parsed.rlike(_NORMALIZED_VALUE_PATTERN)
    )
    restored = transform(array(_extract_raw_values(payload)), restore_fields)[0]
    return when(needs_restore, restored).otherwise(fields)
