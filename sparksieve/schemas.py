"""Schema definitions and DataFrame schema enforcement."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sparksieve.functions.columns import quoted

BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has an incompatible type."""


def nullable_struct(**types: DataType) -> StructType:
    """Build a ``StructType`` in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PERSON = nullable_struct(
    id=LONG,
    user_name=STRING,
    first_name=STRING,
    last_name=STRING,
    password_hash=STRING,
    email=STRING,
    gender=STRING,
    city=STRING,
    street=STRING,
    street_number=INT,
    first_ip=STRING,
)
LOGIN = nullable_struct(person_id=LONG, ip=STRING, login_time=TIMESTAMP)
REVIEW = nullable_struct(
    person_id=LONG, multi_account=BooleanType(), reviewed_at=TIMESTAMP
)
RECENT_LOGIN = StructType([*nullable_struct(login_id=LONG), *LOGIN])
LOGIN_REVIEW = nullable_struct(
    login_id=LONG, takeover=BooleanType(), reviewed_at=TIMESTAMP
)
LANDED_FILE = nullable_struct(
    file_path=STRING, folder=STRING, landed_at=TIMESTAMP, file_text=STRING
)
COMPANY = nullable_struct(
    company_id=LONG, company_name=STRING, sector=STRING, capital=DecimalType(38, 18)
)
SUIT = nullable_struct(src_id=LONG, dst_id=LONG, kind=STRING, filed_at=TIMESTAMP)
SUIT_LINE = nullable_struct(line_id=LONG, raw_line=STRING)
TEXT_MESSAGE = nullable_struct(
    msg_seq=LONG, msg_key=BINARY, msg_value=STRING, arrived_at=TIMESTAMP
)
BINARY_MESSAGE = nullable_struct(
    msg_seq=LONG, msg_key=BINARY, msg_value=BINARY, arrived_at=TIMESTAMP
)
SEEN_DIGEST = nullable_struct(digest=BINARY, processed=INT, processed_at=TIMESTAMP)
STOP = nullable_struct(
    event_uuid=STRING,
    train_id=INT,
    line_code=STRING,
    stop_time=TIMESTAMP,
    passenger_on=INT,
    passengers_off=INT,
)
ERROR_RECORD = nullable_struct(
    application_name=STRING,
    application_id=STRING,
    time=TIMESTAMP,
    error_message=STRING,
    value=STRING,
)

TABLES = {
    "persons": PERSON,
    "logins": LOGIN,
    "account_reviews": REVIEW,
    "recent_logins": RECENT_LOGIN,
    "login_reviews": LOGIN_REVIEW,
    "landing_files": LANDED_FILE,
    "companies": COMPANY,
    "suits": SUIT,
    "suit_lines": SUIT_LINE,
    "raw_messages": TEXT_MESSAGE,
    "seen_digests": SEEN_DIGEST,
    "train_stops": STOP,
    "stop_json": TEXT_MESSAGE,
    "stop_avro": BINARY_MESSAGE,
}

# Schemas for records serialized in files and messages. Non-nullable fields are required. If a field
# has a "pattern" in its metadata, its raw values must match that regex.
_PLAIN_DECIMAL_METADATA = {"pattern": r"[+-]?(\d+(\.\d*)?|\.\d+)"}
_UTC_SECONDS_METADATA = {"pattern": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"}
_UTC_MILLISECONDS_METADATA = {"pattern": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"}

NAME_LINE = nullable_struct(id=LONG, name=STRING)
EDGE_LINE = nullable_struct(source=STRING, target=STRING, type=STRING)
BOOK_LINE = nullable_struct(id=STRING, title=STRING, description=STRING)
BOOK_ELEMENT = (
    nullable_struct(_id=STRING, author=STRING, title=STRING, genre=STRING)
    .add("price", DoubleType(), metadata=_PLAIN_DECIMAL_METADATA)
    .add("publish_date", STRING)
    .add("description", STRING)
)
# In exports, the password hash column is named "password" and "id" is required.
PERSON_EXPORT = StructType(
    [
        StructField(
            field.name.removesuffix("_hash"),
            field.dataType,
            nullable=field.name != "id",
        )
        for field in PERSON
    ]
)
LOGIN_EXPORT = nullable_struct(person_id=LONG, ip=STRING).add(
    "timestamp", TIMESTAMP, metadata=_UTC_SECONDS_METADATA
)
STOP_MESSAGE = StructType(
    [
        StructField("event", STRING, nullable=False),
        StructField("trainId", INT, nullable=False),
        StructField("line", STRING, nullable=False),
        StructField(
            "stopTime", TIMESTAMP, nullable=False, metadata=_UTC_MILLISECONDS_METADATA
        ),
        StructField("passengerOn", INT, nullable=False),
        StructField("passengersOff", INT, nullable=False),
    ]
)

_TYPE_WIDENING_CHAINS = (
    [ByteType(), ShortType(), INT, LONG],
    [FloatType(), DoubleType()],
)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or any(
        actual in chain and expected in chain[chain.index(actual) :]
        for chain in _TYPE_WIDENING_CHAINS
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` and align it with ``schema`` by column name, without reading any rows.

    Extra columns are dropped and narrower numeric types are widened. All missing or mistyped columns are
    reported in a single ``SchemaMismatchError``, whereas ``DataFrame.to`` would fill missing ones with nulls.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} is missing" for name in schema.names if name not in actual_types
    ] + [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if field.name in actual_types
        and not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    if list(actual_types.items()) == [
        (field.name, field.dataType) for field in schema
    ] and len(df.columns) == len(schema):
        return df
    return df.selectExpr(
        *[
            (
                quoted(field.name)
                if actual_types[field.name] == field.dataType
                else f"{field.dataType.simpleString()}({quoted(field.name)}) AS {quoted(field.name)}"
            )
            for field in schema
        ]
    )
