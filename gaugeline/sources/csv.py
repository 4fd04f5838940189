"""Strict CSV parsing against a declared schema.

Spark's CSV reader repairs stray quotes and reads `17,37` as 1737. That is too permissive for loads
that must quarantine bad records, so lines are read as text and validated field by field.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampType,
)

from gaugeline.functions.columns import optimization_barrier
from gaugeline.functions.text import (
    matches,
    parse_decimal,
    parse_integer,
    parse_utc_time,
)
from gaugeline.sources.lines import scan_text

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def scan_csv(
    spark: SparkSession, path: str, schema: str, *, streaming: bool = False
) -> DataFrame:
    """Read a directory of CSV files in batch or streaming mode; see `parse_csv_lines`."""
    return parse_csv_lines(scan_text(spark, path, streaming=streaming), schema)


def parse_csv_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse `raw_line` into typed columns and add `problem`, which is null for valid lines.

    A valid line is correctly quoted and has one field per column, each either empty (null) or of
    the column's type. Whitespace is not trimmed. Headers and blank lines are dropped.
    """
    struct_type = StructType.fromDDL(schema)
    line = col("raw_line")
    records = lines.where((trim(line) != "") & (line != ",".join(struct_type.names)))

    is_well_formed = matches(
        line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(struct_type) - 1}}}"
    )
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    raw_columns = {
        f"_{name}": _unquote(get("_fields", i))
        for i, name in enumerate(struct_type.names)
    }
    typed_columns = {
        field.name: _cast_field(col(f"_{field.name}"), field.dataType)
        for field in struct_type
    }
    cast_failures = (
        col(f"_{name}").isNotNull() & col(name).isNull() for name in struct_type.names
    )
    error_code = when(col("_fields").isNull(), "malformed_line").when(
        reduce(operator.or_, cast_failures), "bad_value"
    )
    return (
        records.withColumn(
            "_fields", optimization_barrier(when(is_well_formed, fields))
        )
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("problem", error_code)
        .drop("_fields", *raw_columns)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type.precision, data_type.scale)
    if isinstance(data_type, TimestampType):
        return parse_utc_time(text)
    return text.try_cast(data_type)
