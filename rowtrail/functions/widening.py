"""Type widening for schema evolution: finds a common type for the old and new versions of a column."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtrail.functions.avro_types import MAX_DECIMAL_PRECISION

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def wider_type(old: DataType, new: DataType) -> DataType:
    """Return a common type: widen numerics, merge struct fields, and fall back to string for incompatible types."""
    if old == new or isinstance(new, NullType):
        return old
    if isinstance(old, TIME_TYPES) and isinstance(new, TIME_TYPES):
        return TimestampType()
    match old, new:
        case StructType(), StructType():
            field_types = {field.name: field.dataType for field in old}
            for field in new:
                field_types[field.name] = wider_type(
                    field_types.get(field.name, field.dataType), field.dataType
                )
            return StructType(
                [
                    StructField(name, data_type)
                    for name, data_type in field_types.items()
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(wider_type(old.elementType, new.elementType))
        case MapType(), MapType():
            return MapType(
                wider_type(old.keyType, new.keyType),
                wider_type(old.valueType, new.valueType),
            )
        case IntegralType(), IntegralType():
            return LongType()
        case DecimalType(), DecimalType():
            scale = max(old.scale, new.scale)
            precision = (
                max(old.precision - old.scale, new.precision - new.scale) + scale
            )
            return (
                DecimalType(precision, scale)
                if precision <= MAX_DECIMAL_PRECISION
                else StringType()
            )
        case (
            IntegralType() | FloatType() | DoubleType(),
            IntegralType() | FloatType() | DoubleType(),
        ):
            return DoubleType()
    return StringType()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to a wider schema, filling missing columns and struct fields with null."""
    schemas_match = df.schema.simpleString() == schema.simpleString()
    return df if schemas_match else df.selectExpr(*_widen_fields_sql(df.schema, schema))


def union_widened(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union by name, widening each column to a common type and filling missing columns with null."""
    schema = wider_type(left_df.schema, right_df.schema)
    return conform_to_schema(left_df, schema).union(conform_to_schema(right_df, schema))


def _widen_fields_sql(old: StructType, new: StructType, prefix: str = "") -> list[str]:
    def build_field_sql(name: str, data_type: DataType) -> str:
        if name not in old.names:
            return f"CAST(NULL AS {data_type.simpleString()})"
        return _widen_value_sql(f"{prefix}`{name}`", old[name].dataType, data_type)

    return [
        f"{build_field_sql(field.name, field.dataType)} AS `{field.name}`"
        for field in new
    ]


def _widen_value_sql(value: str, old: DataType, new: DataType) -> str:
    """Build SQL that converts a value to a wider type. Unlike a plain cast, it matches struct fields by name."""
    if old.simpleString() == new.simpleString():
        return value
    match old, new:
        case StructType(), StructType():
            return f"IF({value} IS NULL, NULL, struct({', '.join(_widen_fields_sql(old, new, f'{value}.'))}))"
        case ArrayType(), ArrayType():
            return f"transform({value}, item -> {_widen_value_sql('item', old.elementType, new.elementType)})"
        case MapType(), MapType():
            value = f"transform_values({value}, (key, item) -> {_widen_value_sql('item', old.valueType, new.valueType)})"
        case StructType() | ArrayType() | MapType(), StringType():
            return f"to_json({value}, map('ignoreNullFields', 'false'))"
        case BinaryType(), StringType():
            return f"lower(hex({value}))"
    return f"CAST({value} AS {new.simpleString()})"
