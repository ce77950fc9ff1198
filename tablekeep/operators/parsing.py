"""Parse raw text lines into typed rows without failing the job on malformed input.

Both parsers take rows with a `raw_line` column and preserve all input columns. They add an
`outcome`, a `reason` (null for valid lines) and the schema's columns (null for invalid lines).
A column declared NOT NULL must have a value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekeep.functions.json_values import is_valid_field
from tablekeep.functions.typed_text import parse_text

OK = "ok"

# Matches one RFC 4180 field and its trailing comma, anchored to the previous match. Possessive
# quantifiers let a field of any length match without backtracking or recursion.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def parse_csv_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse CSV lines, setting `outcome` to 'ok', 'bad_shape' or 'bad_value'.

    Fields may be double-quoted, with embedded quotes escaped by doubling. Empty fields are null,
    whether quoted or not. Whitespace is not trimmed.
    """
    schema = _to_struct_type(schema)
    line, fields = F.col("raw_line"), F.col("_fields")
    tokenized = lines.withColumn(
        "_fields",
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1),
    )
    is_full_match = F.octet_length(F.concat_ws(",", fields)) == F.octet_length(line)
    text_exprs = {
        f"_text_{f.name}": _unquote(F.get(fields, i)) for i, f in enumerate(schema)
    }
    is_well_formed = (F.size(fields) == len(schema)) & is_full_match
    unquoted = tokenized.withColumns(text_exprs | {"_is_whole": is_well_formed})
    typed = unquoted.withColumns(
        {
            f"_value_{f.name}": parse_text(F.col(f"_text_{f.name}"), f.dataType)
            for f in schema
        }
    )
    values = {f.name: F.col(f"_value_{f.name}") for f in schema}
    field_checks = {
        f.name: values[f.name].isNotNull()
        | (F.col(f"_text_{f.name}").isNull() & f.nullable)
        for f in schema
    }
    parse_error = ("bad_shape", f"not {len(schema)} comma-separated fields")
    return _validate_parsed_rows(
        typed,
        lines.columns,
        schema,
        F.col("_is_whole"),
        parse_error,
        field_checks,
        values,
    )


def parse_json_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse one JSON object per line, setting `outcome` to 'ok', 'bad_json' or 'bad_value'.

    Field names are case-sensitive and fields not in the schema are ignored. Declare an object as
    `map<string,string>` to skip validation of its members.
    """
    schema = _to_struct_type(schema)
    members = F.col("_members")
    parsed = with_json_members(lines, "_members")
    field_checks = {f.name: is_valid_field(members[f.name], f) for f in schema}
    values = {f.name: members[f.name].try_cast(f.dataType) for f in schema}
    parse_error = ("bad_json", "not one JSON object")
    return _validate_parsed_rows(
        parsed,
        lines.columns,
        schema,
        members.isNotNull(),
        parse_error,
        field_checks,
        values,
    )


def with_json_members(lines: DataFrame, output_col: str) -> DataFrame:
    """Add a map from field name to value, which is null unless the line is one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array with its hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64("raw_line").cast("string")
    wrapped = F.concat(F.lit("["), F.col("raw_line"), F.lit(","), sentinel, F.lit("]"))
    is_well_formed = F.try_variant_get("_sealed", "$[1]", "string") == sentinel
    members = F.when(
        is_well_formed, F.try_variant_get("_sealed", "$[0]", "map<string,variant>")
    )
    parsed = lines.withColumn("_sealed", F.try_parse_json(wrapped))
    return parsed.select(*lines.columns, members.alias(output_col))


def _validate_parsed_rows(
    parsed: DataFrame,
    passthrough_cols: list[str],
    schema: StructType,
    is_well_formed: Column,
    parse_error: tuple[str, str],
    field_checks: Mapping[str, Column],
    values: Mapping[str, Column],
) -> DataFrame:
    malformed_outcome, malformed_reason = parse_error
    field_errors = [
        F.when(~field_checks[f.name], f"{f.name} is no {f.dataType.simpleString()}")
        for f in schema
    ]
    validated = parsed.withColumn(
        "_misfits", F.when(is_well_formed, F.concat_ws("; ", *field_errors))
    )
    errors = F.col("_misfits")
    outcome = (
        F.when(errors.isNull(), malformed_outcome)
        .when(errors == "", OK)
        .otherwise("bad_value")
    )
    reason = F.when(errors.isNull(), malformed_reason).when(errors != "", errors)
    typed_cols = [F.when(errors == "", values[f.name]).alias(f.name) for f in schema]
    return validated.select(
        *passthrough_cols, outcome.alias("outcome"), reason.alias("reason"), *typed_cols
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
