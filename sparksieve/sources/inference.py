"""Schema inference over a column of records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


def _deduplicate_fields(data_type: DataType) -> DataType:
    """Merge the duplicate fields Spark infers for repeated keys, falling back to string if their types differ."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    field_types: dict[str, DataType] = {}
    for field in data_type:
        field_type = _deduplicate_fields(field.dataType)
        field_types[field.name] = (
            field_type
            if field_types.get(field.name, field_type) == field_type
            else StringType()
        )
    return StructType(
        [StructField(name, field_type) for name, field_type in field_types.items()]
    )


def disambiguate_field_names(data_type: DataType) -> DataType:
    """Append underscores to make field names unique ignoring case, since Spark columns are case-insensitive."""
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    aliases, used_names = {}, set()
    # Lowercase sorts last, so iterating in reverse leaves the lowercase name unchanged.
    for name in sorted(data_type.names, reverse=True):
        aliases[name] = name
        while aliases[name].lower() in used_names:
            aliases[name] += "_"
        used_names.add(aliases[name].lower())
    return StructType(
        [
            StructField(aliases[field.name], disambiguate_field_names(field.dataType))
            for field in data_type
        ]
    )


def infer_schema(
    text_df: DataFrame, text_format: str, options: Mapping[str, str]
) -> StructType:
    """Infer a schema from a single column of records using Spark's ``json`` or ``xml`` reader.

    The readers accept a ``Dataset[String]`` only on the JVM side. PySpark's wrapper requires an RDD,
    which would round-trip every record through a Python worker.
    """
    spark = text_df.sparkSession
    string_dataset = getattr(text_df._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    reader = spark.read.options(**{**options, "mode": "PERMISSIVE"})._jreader
    return _deduplicate_fields(
        DataFrame(getattr(reader, text_format)(string_dataset), spark).schema
    )
