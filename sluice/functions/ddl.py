"""Column expressions that read and write ``CREATE TABLE`` statements.

There is no SQL parser here. A statement is accepted only in a narrow, regular
shape: ``CREATE TABLE [IF NOT EXISTS] name (item, ...) [options]`` where each
item is ``name type[(n[,m])] [NULL|NOT NULL] [DEFAULT literal] [COMMENT 'text']``.
Anything outside that shape is rejected with a reason instead of guessed at.
All of it is Java regular expressions evaluated by Spark, per row, with no
shuffle. Possessive quantifiers keep the matcher linear on long statements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces of the statement grammar.
_SQ = r"'(?:[^'\\]++|''|\\.)*+'"          # single-quoted string, '' or \x escapes
_DQ = r'"(?:[^"\\]++|""|\\.)*+"'          # double-quoted string
_BQ = r"`(?:[^`]++|``)*+`"                # back-quoted identifier
_TEXT = r"[^()'\"`]++|" + _SQ + "|" + _DQ + "|" + _BQ


def _parentheses(depth: int) -> str:
    """A pair of parentheses with at most ``depth`` - 1 pairs inside each other."""
    inner = "|" + _parentheses(depth - 1) if depth > 1 else ""
    return r"\((?:" + _TEXT + inner + r")*+\)"


#: Parentheses may be nested this deep inside a column list.
NESTING = 40
_PAREN = _parentheses(NESTING)
NAME = r"(?:" + _BQ + r"|[^\s`'\"(),.]++)"

# Statement up to the end of its column list, which is group 1; what follows is not read.
STATEMENT = (r"(?is)^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?"
             + NAME + r"(?:\s*\.\s*" + NAME + r")?\s*"
             + r"\(((?:" + _TEXT + "|" + _PAREN + r")*+)\)")

CREATE_TABLE_PREFIX = r"(?is)^\s*create\s+table\b"

# Quoted text, removed before counting parentheses.
QUOTED = _SQ + "|" + _DQ + "|" + _BQ

# One top-level item of the column list: a run with no comma outside quotes or parentheses.
ITEM = r"(?:[^,()'\"`]++|" + _SQ + "|" + _DQ + "|" + _BQ + "|" + _PAREN + r")++"

# A table-level constraint instead of a column.
CONSTRAINT = r"(?i)^(?:PRIMARY|KEY|UNIQUE|INDEX|CONSTRAINT|FOREIGN)\b"

# A column item. Groups: 1 name, 2 type, 3 length, 4 scale, 5 nullability,
# 6 default literal, 7 comment text.
COLUMN = (r"(?is)^(" + _BQ + r"|[^\s`'\"(),]++)\s+([a-z]+)"
          r"(?:\s*\(\s*(0*[0-9]{1,9})\s*(?:,\s*([0-9]+)\s*)?\))?"
          r"(?:\s+(not\s+null|null))?"
          r"(?:\s+default\s+(" + _SQ + "|" + _DQ + r"|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|null))?"
          r"(?:\s+comment\s+'((?:[^'\\]++|''|\\.)*+)')?\z")

# Text up to and including a quote written as '' or \' inside a quoted string; other escapes stay as written.
ESCAPED_QUOTE = r"(?s)((?:[^'\\]++|\\[^'])*+)(?:''|\\')"

# Target table options, rendered in name order.
DEFAULT_TABLE_OPTIONS = {
    "ENGINE": "InnoDB",
    "DEFAULT CHARSET": "utf8mb4",
    "COLLATE": "utf8mb4_0900_ai_ci",
}

# Source type words and the neutral type each maps to; other types are unmapped.
NEUTRAL_TYPES = {"INT": "INTEGER", "INTEGER": "INTEGER", "TINYINT": "TINYINT", "VARCHAR": "VARCHAR"}
# Neutral types and their target-dialect type; VARCHAR keeps its length.
TARGET_TYPES = {"INTEGER": "int", "TINYINT": "int"}
DEFAULT_VARCHAR_LENGTH = 255


def _trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def column_list(statement: Column) -> Column:
    """Text between the outer parentheses; null when the shape does not match."""
    return F.nullif(F.regexp_extract(statement, STATEMENT, 1), F.lit(""))


def list_items(body: Column) -> Column:
    """Top-level items of a column list, trimmed."""
    return F.transform(F.regexp_extract_all(body, F.lit(ITEM), 0), _trim_space)


def top_level_commas(body: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_replace(body, QUOTED + "|" + _PAREN, ""), "[^,]", ""))


def is_blank(statement: Column) -> Column:
    return statement.isNull() | statement.rlike(r"^\s*\z")


def parentheses_unbalanced(statement: Column) -> Column:
    """Whether a parenthesis outside quotes is never closed, or closed before it opens."""
    marks = F.regexp_replace(F.regexp_replace(statement, QUOTED, ""), "[^()]", "")
    step = lambda depth, mark: F.when(depth < 0, depth).when(mark == "(", depth + 1).when(mark == ")", depth - 1).otherwise(depth)
    return F.aggregate(F.split(marks, ""), F.lit(0), step) != 0


def neutral_type(source_type: Column) -> Column:
    mapping = F.create_map(*[x for k, v in NEUTRAL_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return mapping[F.upper(source_type)]


def target_type(neutral: Column, length: Column) -> Column:
    fixed = F.create_map(*[x for k, v in TARGET_TYPES.items() for x in (F.lit(k), F.lit(v))])
    varchar = F.concat(F.lit("varchar("), F.coalesce(length, F.lit(DEFAULT_VARCHAR_LENGTH)).cast("string"), F.lit(")"))
    return F.when(neutral == "VARCHAR", varchar).otherwise(fixed[neutral])


def unquoted(name: Column) -> Column:
    """A name as written in a statement, without backquotes."""
    inner = F.substring(name, F.lit(2), F.length(name) - 2)
    return F.when(name.startswith("`"), F.replace(inner, F.lit("``"), F.lit("`"))).otherwise(name)


def parse_column(item: Column) -> Column:
    """One column item as ``struct<name, source_type, length, nullable, default_value, comment>``."""
    def group(i: int) -> Column:
        return F.regexp_extract(item, COLUMN, i)

    name = unquoted(group(1))
    length = F.nullif(group(3), F.lit("")).try_cast("int")
    nullability = F.upper(F.regexp_replace(group(5), r"\s+", " "))
    default = group(6)
    default_value = F.when((default == "") | (F.upper(default) == "NULL"), F.lit(None).cast("string")).otherwise(default)
    comment_raw = F.regexp_extract(item, COLUMN, 7)
    has_comment = F.regexp_extract(item, r"(?is)\s+comment\s+'(?:[^'\\]++|''|\\.)*+'\z", 0) != ""
    comment = F.when(has_comment, F.regexp_replace(comment_raw, ESCAPED_QUOTE, "$1'"))
    return F.struct(
        name.alias("name"),
        F.upper(group(2)).alias("source_type"),
        length.alias("length"),
        (nullability != "NOT NULL").alias("nullable"),
        default_value.alias("default_value"),
        comment.alias("comment"),
    )


def quote_identifier(name: Column) -> Column:
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def render_column(name: Column, target: Column, nullable: Column, default_value: Column,
                  comment: Column) -> Column:
    """Target-dialect text of one column definition."""
    return F.concat(
        quote_identifier(name), F.lit(" "), target,
        F.when(~nullable, F.lit(" NOT NULL")).otherwise(F.lit("")),
        F.when(default_value.isNotNull(), F.concat(F.lit(" DEFAULT "), default_value)).otherwise(F.lit("")),
        F.when(comment.isNotNull(),
               F.concat(F.lit(" COMMENT '"), F.replace(comment, F.lit("'"), F.lit("''")), F.lit("'"))
               ).otherwise(F.lit("")),
    )


def table_options_text(options: dict[str, str] | None = None) -> str:
    opts = DEFAULT_TABLE_OPTIONS if options is None else options
    return "".join(f" {k} {opts[k]}" for k in sorted(opts))


def render_create_table(schema: Column, table: Column, column_texts: Column,
                        options: dict[str, str] | None = None) -> Column:
    """``CREATE TABLE `schema`.`table` (`` newline, columns joined by comma-newline, ``)`` options."""
    return F.concat(
        F.lit("CREATE TABLE "), quote_identifier(F.coalesce(schema, F.lit(""))), F.lit("."),
        quote_identifier(F.coalesce(table, F.lit(""))), F.lit(" (\n"),
        F.array_join(column_texts, ",\n"), F.lit(")"), F.lit(table_options_text(options)),
    )
