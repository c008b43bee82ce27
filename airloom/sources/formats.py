"""Parse CSV, JSON and XML documents into records, entirely within the JVM.

Spark's file readers are unsuitable here: they map CSV columns by position across files, do not number
records, and return partial results for corrupt files. Each parser takes one document per row in the ``text``
column and returns the remaining columns plus

* ``problem``: the parse error, or null if the document is readable;
* ``record_no``: the record's 1-based position in the document; a document with no records yields one row with null;
* ``record``: a struct with one string field per requested name, null where the field is missing from the document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    expr,
    from_json,
    from_xml,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

# A field is quoted only if it starts with a quote. An unterminated quoted field extends to the end of the file.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^;\r\n]*+'
_CSV_LINE_PATTERN = rf"(?<![^\r\n])(?![ \t]*+(?:[\r\n]|\z)){_CSV_FIELD_PATTERN}(?:;{_CSV_FIELD_PATTERN})*+"
_CSV_QUOTED_PATTERN = r'\A"((?:[^"]++|"")*+)"?+'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRICT_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Content allowed outside the root element: whitespace, declarations and comments.
_XML_MISC_PATTERN = r"(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*+>)*+"


def csv_records(documents: DataFrame, names: list[str], id_name: str) -> DataFrame:
    """Parse semicolon-delimited text into records, resolving columns from each document's own header."""
    header = col("header")
    parse_error = when(~array_contains(header, id_name), f"no column {id_name}")
    column_indices = transform(
        _build_literal_array(names),
        lambda name: array_position(header, name).cast("int") - 1,
    )
    lines = regexp_extract_all("text", lit(_CSV_LINE_PATTERN), 0)
    exploded_df = (
        documents.withColumn(
            "header", _split_csv_line(regexp_extract("text", _CSV_LINE_PATTERN, 0))
        )
        .withColumns({"problem": parse_error, "places": column_indices, "lines": lines})
        .withColumn("items", F.slice("lines", 2, greatest(size("lines"), lit(0))))
        .drop("header", "lines")
        .transform(_explode_items)
        .withColumn("fields", _split_csv_line(col("item")))
    )
    field_exprs = ", ".join(
        f"get(fields, places[{index}]) AS `{name}`" for index, name in enumerate(names)
    )
    return exploded_df.withColumn("record", expr(f"struct({field_exprs})")).drop(
        "item", "fields", "places"
    )


def json_records(documents: DataFrame, names: list[str], list_name: str) -> DataFrame:
    """Parse the ``list_name`` array of each JSON object into records. Numbers are returned as strings."""
    # ``from_json`` stops after the first value; wrapping the document in an envelope forces it to parse all the text.
    envelope = from_json(
        concat(lit('{"document":'), "text", lit(',"closed":true}')),
        f"document struct<`{list_name}` array<string>>, closed boolean, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    items = col("parsed.document")[list_name]
    parse_error = when(col("parsed.closed").isNull(), "malformed JSON").when(
        col("parsed.damaged").isNotNull() | items.isNull(), f"no list {list_name}"
    )
    return (
        documents.withColumn("parsed", envelope)
        .withColumns({"problem": parse_error, "items": items})
        .drop("parsed")
        .transform(_explode_items)
        .withColumn("record", from_json("item", _build_string_schema(names)))
        .drop("item")
    )


def xml_records(
    documents: DataFrame, names: list[str], root: str, header: str, element: str
) -> DataFrame:
    """Parse the XML root's ``element`` children into records, adding the value of its ``header`` child to each."""
    element_fields = [name for name in names if name != header]
    schema = f"`{header}` string, `{element}` array<struct<{_build_string_schema(element_fields)}>>, damaged string"
    text = col("text")
    # ``from_xml`` ignores the root element's name and any trailing content, so validate both separately.
    has_expected_root = text.rlike(rf"(?s)\A{_XML_MISC_PATTERN}<{root}[\s/>]")
    has_trailing_content = text.rlike(
        rf"(?s)<(?:/{root}\s*+|{root}\s*+/)>{_XML_MISC_PATTERN}."
    )
    parse_error = when(
        col("parsed.damaged").isNotNull() | has_trailing_content, "malformed XML"
    ).when(~has_expected_root, f"no root {root}")
    return (
        documents.withColumn("parsed", from_xml(text, schema, _STRICT_XML_OPTIONS))
        .withColumns(
            {
                "problem": parse_error,
                "stamp": col("parsed")[header],
                "items": col("parsed")[element],
            }
        )
        .drop("parsed")
        .transform(_explode_items)
        .withColumn("record", col("item").withField(header, col("stamp")))
        .drop("item", "stamp")
    )


def _explode_items(documents: DataFrame) -> DataFrame:
    valid_items = when(col("problem").isNull(), col("items"))
    return (
        documents.select("*", posexplode_outer(valid_items).alias("position", "item"))
        .withColumn("record_no", col("position") + 1)
        .drop("text", "items", "position")
    )


def _split_csv_line(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _CSV_QUOTED_PATTERN, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(";"), line), lit(f";({_CSV_FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ";")
    )


def _build_literal_array(names: list[str]) -> Column:
    return split(lit(";".join(names)), ";")


def _build_string_schema(names: list[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)
