"""Declared schemas of the input tables, with schema validation and type casting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from uptally.functions.times import parse_dmy

TRACKER_SCHEMAS = {
    "issues": (
        "id bigint, pkey string, summary string, priority int, issuetype int, resolution int, "
        "issuestatus int, project bigint, created timestamp_ntz, duedate timestamp_ntz, "
        "reporter string, assignee string"
    ),
    "component": "id bigint, cname string, project bigint",
    "nodeassociation": "source_node_id bigint, sink_node_id bigint, association_type string",
    "changegroup": "id bigint, issueid bigint, author string, created timestamp_ntz",
    "changeitem": "groupid bigint, field string, oldvalue string, newvalue string",
    "customfieldvalue": "issue bigint, customfield bigint, stringvalue string, numbervalue double",
    "issue_codes": "kind string, code int, pname string",
    "userbase": "id bigint, username string",
    "membershipbase": "user_name string, group_name string",
}

SCHEMAS = {
    **TRACKER_SCHEMAS,
    "sla_factor": "component_id bigint, priority_id int, factor double",
    "sla_owner": (
        "component_id bigint, component_info string, sla_type int, owner_id bigint, "
        "check_name string"
    ),
    "alerts": (
        "alertid bigint, monitor int, triggerid bigint, clock bigint, subject string, "
        "sendto string"
    ),
}

# The tracker's lookup tables, which are combined into `issue_codes`.
CODE_TABLES = ("issuetype", "priority", "issuestatus")
CODE_TABLE_SCHEMA = "id int, pname string"

_NARROW_INTEGERS = (ByteType(), ShortType(), IntegerType())


class SchemaError(ValueError):
    """Raised when a table cannot be conformed to its declared schema."""


def conform_to_schema(
    df: DataFrame, table: str, schema: str | None = None
) -> DataFrame:
    """Select a table's declared columns case-insensitively and cast them to the declared types.

    A missing column or unsupported cast raises `SchemaError` immediately. A value that cannot be
    cast fails the job at execution time with an error naming the column, instead of becoming null.
    """
    fields = {field.name.lower(): field for field in df.schema}
    expected = StructType.fromDDL(schema or SCHEMAS[table])
    missing = [name for name in expected.names if name not in fields]
    if missing:
        raise SchemaError(f"table {table} lacks the columns: {', '.join(missing)}")
    return df.select(
        *(_cast_or_fail(fields[f.name], f, table).alias(f.name) for f in expected)
    )


def _cast_or_fail(source: StructField, target: StructField, table: str) -> Column:
    column = col(source.name)
    source_type = source.dataType
    target_type = target.dataType
    if source_type == target_type:
        return column
    if source_type in _NARROW_INTEGERS and target_type in (
        IntegerType(),
        LongType(),
        DoubleType(),
    ):
        # A widening cast cannot fail, and only a plain cast preserves predicate pushdown.
        return column.cast(target_type)
    message = (
        f"{table}.{target.name} cannot be converted to {target_type.simpleString()}"
    )
    converted = _try_cast(column, source_type, target_type)
    if converted is None:
        raise SchemaError(f"{message} from {source_type.simpleString()}")
    cast_error = raise_error(concat(lit(f"{message}: "), column.cast("string")))
    return when(column.isNotNull(), coalesce(converted, cast_error))


def _try_cast(
    column: Column, source_type: DataType, target_type: DataType
) -> Column | None:
    """Cast a column, yielding null for invalid values. Return None if the cast is unsupported."""
    match source_type, target_type:
        case FractionalType(), IntegralType():
            return when(
                column.try_cast(target_type) == column, column.try_cast(target_type)
            )
        case NumericType() | StringType(), NumericType() | StringType():
            return column.try_cast(target_type)
        case StringType(), TimestampNTZType():
            return coalesce(parse_dmy(column), column.try_cast(target_type))
        case TimestampType(), TimestampNTZType():
            epoch = lit("1970-01-01").cast(target_type)
            return timestamp_add("MICROSECOND", unix_micros(column), epoch)
        case (DateType(), TimestampNTZType()) | (NullType(), _):
            return column.cast(target_type)
    return None
