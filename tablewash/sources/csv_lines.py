"""Strict parsing of CSV lines stored in a string column.

``from_csv`` pads short lines, trims numbers and tolerates stray quotes. Quarantining malformed lines
requires strict validation, so the grammar is defined here as regular expressions.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StringType, StructType

from tablewash.functions.text import matches

LOADED = "loaded"
BAD_FIELDS = "bad_fields"
BAD_VALUE = "bad_value"

# Possessive quantifiers never backtrack, which avoids a stack overflow on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def parse_csv_lines(lines: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse CSV lines into the schema's columns plus a ``status``, dropping null, empty and header lines.

    The status is ``bad_fields`` unless the line splits into exactly the schema's fields, ``bad_value`` if
    the first field is null or a value is invalid for its type, and otherwise ``loaded``. The schema's columns
    are null unless the status is ``loaded``. Supports strings, non-negative longs (ids) and decimals.
    """
    text = F.col(column)
    is_well_formed = matches(text, ",".join([_FIELD_PATTERN] * len(schema)))
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    type_mismatches = [
        ~matches(field.name, _value_pattern(field.dataType))
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    status = (
        F.when(F.isnull("_fields"), BAD_FIELDS)
        .when(
            functools.reduce(operator.or_, type_mismatches, F.isnull(schema.names[0])),
            BAD_VALUE,
        )
        .otherwise(LOADED)
    )
    is_loaded = F.col("status") == LOADED
    typed_cols = [
        F.when(is_loaded, F.col(field.name).try_cast(field.dataType)).alias(field.name)
        for field in schema
    ]
    return (
        lines.filter(~text.isin("", ",".join(schema.names)))
        .withColumn("_fields", F.when(is_well_formed, fields))
        .withColumns(
            {
                name: _unquote(F.get("_fields", index))
                for index, name in enumerate(schema.names)
            }
        )
        .withColumn("status", status)
        .select(*lines.columns, "status", *typed_cols)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def _value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, LongType):
        return "[0-9]{1,18}"
    if isinstance(data_type, DecimalType):
        fraction = rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        return f"-?[0-9]{{1,{data_type.precision - data_type.scale}}}{fraction}"
    raise TypeError(f"cannot validate CSV fields of type {data_type.simpleString()}")
