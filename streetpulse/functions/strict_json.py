"""Strict JSON parsing that returns reject reasons as values and never fails a task.

The schema defines a payload's required keys. ``string`` fields accept any JSON value as text.
Arrays of ``double`` are parsed leniently: quoted decimals are read as numbers, other elements
become null, and a value that is not such an array becomes null. All other types must match the
schema or be null.
"""

import operator
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    concat,
    from_json,
    get_json_object,
    json_object_keys,
    lit,
    map_keys,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from streetpulse.functions.evaluation import let
from streetpulse.functions.numbers import parse_decimal

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"

_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The parser converts numbers to doubles, which can alter those with an exponent or many digits.
_LOSSY_NUMBER_PATTERN = r"(?=-?(?:[\d.]{17}|[\d.]++[eE]))-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
_UP_TO_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[\d-][\d.eE+-]*+)*+)'
    rf"({_LOSSY_NUMBER_PATTERN})"
)
_NUMBER_MARKER = uuid.uuid4().hex

KeyPath = tuple[str, ...]


def parse_object(payload: Column, schema: StructType) -> Column:
    """Parse ``payload`` into a struct using ``schema``. Validate it with ``get_reject_reason``."""
    parsed = _from_json(payload, schema)
    number_arrays = {
        path: data_type
        for path, data_type in _iter_leaf_fields(schema)
        if _is_number_array(data_type)
    }
    if not number_arrays:
        return parsed
    # Nearly all payloads match the schema on the first pass; only the rest are parsed again.
    lenient = _from_json(payload, _number_arrays_as_strings(schema))
    for path, data_type in number_arrays.items():
        raw_values = extract_value(payload, path, _elements_as_strings(data_type))
        lenient = lenient.withField(
            _quote_path(path), _parse_decimals(raw_values, data_type)
        )
    return let(
        parsed, lambda strict: when(_is_well_formed(strict), strict).otherwise(lenient)
    )


def get_reject_reason(payload: Column, parsed: Column, schema: StructType) -> Column:
    """Return ``bad_json``, ``missing_field`` or null for a payload and its ``parse_object`` result.

    The parser returns null for both a missing key and an explicit null. Only a missing key is
    an error, so the keys are inspected only when a parsed field is null.
    """
    paths = [path for path, _ in _iter_leaf_fields(schema)]
    has_null = reduce(
        operator.or_, (_get_nested_field(parsed, path).isNull() for path in paths)
    )
    key_reject_reason = when(json_object_keys(payload).isNull(), BAD_JSON).when(
        _has_missing_key(payload, paths), MISSING_FIELD
    )
    return when(~_is_well_formed(parsed), BAD_JSON).when(has_null, key_reject_reason)


def extract_value(payload: Column, path: KeyPath, data_type: DataType) -> Column:
    """Return the value at ``path``, or null for a missing key, type mismatch or malformed JSON."""
    parsed = _from_json(payload, build_nested_type(path, data_type))
    return let(
        parsed,
        lambda record: when(_is_well_formed(record), _get_nested_field(record, path)),
    )


def parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as one ``data_type`` JSON value; null if invalid or followed by more content.

    ``from_json`` stops reading after the first value. Wrapping the text in an object with a
    trailing sentinel key forces the parser to consume all of it. The sentinel is the text's hash
    and must be the only other key, so the text cannot inject keys or close the object early.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"wrapper":{"value":'), text, lit(',"'), sentinel, lit('":null}}')
    )
    schema = StructType([StructField("wrapper", MapType(StringType(), data_type))])

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed["wrapper"]) == array(lit("value"), sentinel)
        return when(
            _is_well_formed(parsed) & has_expected_keys, parsed["wrapper"]["value"]
        )

    return let(_from_json(wrapped, schema), unwrap)


def quote_lossy_numbers(text: Column) -> Column:
    """Quote and mark numbers that parsing could alter, without affecting JSON validity."""
    return regexp_replace(text, _UP_TO_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unquote_fragile_numbers(text: Column) -> Column:
    """Undo ``quote_lossy_numbers`` in any fragment of its output."""
    restored = regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def parse_number_array(text: Column, data_type: ArrayType) -> Column:
    """Leniently parse ``text`` as a JSON array of numbers, which may be nested."""
    return _parse_decimals(
        parse_single_value(text, _elements_as_strings(data_type)), data_type
    )


def build_nested_type(path: KeyPath, data_type: DataType) -> DataType:
    """Build a nested struct type with a ``data_type`` field at ``path``."""
    for key in reversed(path):
        data_type = StructType([StructField(key, data_type)])
    return data_type


def _from_json(text: Column, schema: StructType) -> Column:
    return from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def _has_missing_key(payload: Column, paths: list[KeyPath]) -> Column:
    required_keys = defaultdict(list)
    for path in paths:
        required_keys[path[:-1]].append(lit(path[-1]))
    presence_checks = []
    for parent, keys in required_keys.items():
        json_path = "$" + "".join(f"['{key}']" for key in parent)
        actual_keys = json_object_keys(
            get_json_object(payload, json_path) if parent else payload
        )
        presence_checks.append(
            array_size(array_except(array(*keys), actual_keys)).eqNullSafe(0)
        )
    return ~reduce(operator.and_, presence_checks)


def _iter_leaf_fields(
    schema: StructType, parent: KeyPath = ()
) -> Iterator[tuple[KeyPath, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name), field.dataType


def _get_nested_field(struct: Column, path: KeyPath) -> Column:
    return reduce(operator.getitem, path, struct)


def _quote_path(path: KeyPath) -> str:
    return ".".join(f"`{key}`" for key in path)


def _is_number_array(data_type: DataType) -> bool:
    if not isinstance(data_type, ArrayType):
        return False
    return data_type.elementType == DoubleType() or _is_number_array(
        data_type.elementType
    )


def _number_arrays_as_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _number_arrays_as_strings(f.dataType))
                for f in data_type
            ]
        )
    return StringType() if _is_number_array(data_type) else data_type


def _elements_as_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_elements_as_strings(data_type.elementType))
    return StringType()


def _parse_decimals(raw_values: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            raw_values, lambda item: _parse_decimals(item, data_type.elementType)
        )
    return parse_decimal(raw_values)
