"""Headerless Avro binary encoding and decoding for flat records.

``to_avro`` and ``from_avro`` require a module that is not bundled with Spark. A flat record of required
fields is simple to encode: values are concatenated, with integers as varints, strings as length-prefixed
UTF-8, and timestamps as epoch milliseconds. A varint stores a zigzag-encoded number in seven bits per
byte, least significant group first, with the continuation bit set in every byte but the last.

Encoding is a compiled column expression. Decoding is an Arrow UDF, because SQL has no cheap way to
read a byte as a number: the same decoder written as expressions is several times slower.
"""

import json
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sparksieve.functions.columns import quoted, with_columns_evaluated_once
from sparksieve.functions.conversion import all_of

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AVRO_TYPES = {
    "string": "string",
    "int": "int",
    "bigint": "long",
    "timestamp": {"type": "long", "logicalType": "timestamp-millis"},
}
# Varints are written five bytes at a time, as one big-endian word in a long.
_WORD_BYTES = 5
_WORD_BITS = 7 * _WORD_BYTES
_CONTINUATION_BITS = 0x80_80_80_80_80
# Bit offsets of each 7-bit group: (offset in the input number, offset in the encoded word).
_GROUP_SHIFTS = [
    (7 * byte_index, 8 * (_WORD_BYTES - 1 - byte_index))
    for byte_index in range(_WORD_BYTES)
]
# The first millisecond of year 1 and the last of year 9999.
_FIRST_MILLISECOND = -62_135_596_800_000
_LAST_MILLISECOND = 253_402_300_799_999


def _get_field_type(field: StructField) -> str:
    field_type = field.dataType.simpleString()
    if field_type not in _AVRO_TYPES:
        raise TypeError(
            f"{field.name} is {field_type}; Avro messages can hold {', '.join(_AVRO_TYPES)}"
        )
    return field_type


def to_avro_schema(schema: StructType, name: str) -> str:
    """Return the Avro JSON schema that consumers need to read the output of ``encode_avro``."""
    fields = [
        {"name": field.name, "type": _AVRO_TYPES[_get_field_type(field)]}
        for field in schema
    ]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def _encode_varint_word_sql(value_sql: str) -> str:
    """Build SQL for the leading bytes (at most five) of the varint encoding of ``value_sql``."""
    num_bytes = f"int((length(bin({value_sql})) + 6) div 7)"
    groups = [
        f"shiftleft(shiftrightunsigned({value_sql}, {source_shift}) & 127, {target_shift})"
        for source_shift, target_shift in _GROUP_SHIFTS
    ]
    continuation_bits = f"(shiftleft({_CONTINUATION_BITS}, 8 * greatest({_WORD_BYTES + 1} - {num_bytes}, 0)) & {_CONTINUATION_BITS})"
    # A sentinel byte prevents hex() from dropping leading zeros; substring() then strips it.
    word = " | ".join([str(256**_WORD_BYTES), continuation_bits, *groups])
    return f"substring(unhex(hex({word})), 2, {num_bytes})"


def _encode_number_sql(value_sql: str, is_long: bool = False) -> str:
    # Non-nullable input avoids branches, keeping the generated code small enough for the JVM to compile.
    value_sql = f"coalesce({value_sql}, 0L)"
    zigzag = f"(shiftleft({value_sql}, 1) ^ shiftright({value_sql}, 63))"
    if not is_long:
        return _encode_varint_word_sql(zigzag)
    high_bits = f"shiftrightunsigned({zigzag}, {_WORD_BITS})"
    return f"concat({_encode_varint_word_sql(zigzag)}, if({high_bits} = 0, X'', {_encode_varint_word_sql(high_bits)}))"


def _encode_field_sql(field: StructField) -> str:
    column_sql = quoted(field.name)
    field_type = _get_field_type(field)
    if field_type == "string":
        return f"concat({_encode_number_sql(f'octet_length({column_sql})')}, binary({column_sql}))"
    return _encode_number_sql(
        f"unix_millis({column_sql})" if field_type == "timestamp" else column_sql,
        is_long=field_type != "int",
    )


def encode_avro(schema: StructType) -> Column:
    """Encode the columns in ``schema`` as one headerless Avro datum, or null if any column is null."""
    all_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in schema.names)
    return F.expr(
        f"concat(if({all_not_null}, X'', NULL), {', '.join(map(_encode_field_sql, schema))})"
    )


class _BatchReader:
    """Vectorized reader that decodes a batch one field at a time. ``sound`` is the mask of rows still valid."""

    def __init__(self, data: pa.Array) -> None:
        data = data.fill_null(b"").cast(pa.large_binary())
        _, offsets_buffer, data_buffer = data.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            data.offset : data.offset + len(data) + 1
        ]
        self._bytes = np.append(
            np.frombuffer(data_buffer or b"", np.uint8), np.uint8(0)
        )
        self._at = offsets[:-1].copy()
        self._end = offsets[1:]
        self.sound = np.ones(len(data), dtype=bool)

    def numbers(self, bit_width: int) -> np.ndarray:
        zigzag = np.zeros(len(self.sound), dtype=np.uint64)
        active_rows = np.flatnonzero(self.sound)
        for shift in range(0, bit_width, 7):
            byte = self._bytes[self._at[active_rows]].astype(np.uint64)
            is_valid = (self._at[active_rows] < self._end[active_rows]) & (
                byte < 2 ** min(8, bit_width - shift)
            )
            self.sound[active_rows] = is_valid
            self._at[active_rows] += is_valid
            zigzag[active_rows] |= (byte & 127) << shift
            active_rows = active_rows[is_valid & (byte > 127)]
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def byte_strings(self) -> pa.Array:
        lengths = self.numbers(64)
        self.sound &= (lengths >= 0) & (lengths <= self._end - self._at)
        starts, self._at = self._at, self._at + lengths * self.sound
        # Split the buffer at each string's start and end offsets, so the even-indexed slices are the strings.
        offsets = np.append(np.column_stack([starts, self._at]), len(self._bytes))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return slices.take(np.arange(0, len(slices), 2)).cast(pa.binary())


def _decode_fields(
    data: pa.Array, field_types: list[str], field_names: list[str]
) -> pa.StructArray:
    reader = _BatchReader(data)
    fields = [
        (
            reader.byte_strings()
            if field_type == "string"
            else reader.numbers(32 if field_type == "int" else 64)
        )
        for field_type in field_types
    ]
    return pa.StructArray.from_arrays(fields, field_names, mask=pa.array(~reader.sound))


def _cast_decoded_value(raw_value: Column, field_type: str) -> Column:
    if field_type == "string":
        return F.try_validate_utf8(raw_value.cast("string"))
    if field_type == "timestamp":
        return F.timestamp_millis(
            F.when(raw_value.between(_FIRST_MILLISECOND, _LAST_MILLISECOND), raw_value)
        )
    return raw_value.cast(field_type)


def decode_avro(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Decode the Avro datum in ``column``, adding ``_record`` and ``_valid``.

    A datum is invalid if it is null, is truncated, or contains a negative length, invalid UTF-8, an integer
    that overflows its type or a timestamp outside years 1 to 9999. Trailing bytes are ignored.
    """
    field_types = [_get_field_type(field) for field in schema]
    field_names = schema.names
    raw_fields = [
        StructField(name, BinaryType() if field_type == "string" else LongType())
        for name, field_type in zip(field_names, field_types)
    ]

    @F.arrow_udf(StructType(raw_fields))
    def read_avro(data: pa.Array) -> pa.Array:
        return _decode_fields(data, field_types, field_names)

    values = [
        _cast_decoded_value(F.col("_raw")[name], field_type).alias(name)
        for name, field_type in zip(field_names, field_types)
    ]
    decoded = with_columns_evaluated_once(
        df.withColumn("_raw", read_avro(column)), _record=F.struct(*values)
    ).drop("_raw")
    return decoded.withColumn(
        "_valid", all_of(F.col("_record")[name].isNotNull() for name in field_names)
    )
