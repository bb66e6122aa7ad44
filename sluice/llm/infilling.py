"""Cut documents into prefix, middle and suffix, so that a model learns to fill gaps.

A text is a row of units, such as lines. Counting them gives the range of cut
points, a hash of the document's id picks two of them, and one regular
expression with those two numbers as quantifiers matches the whole text and
writes its three parts in their new order. All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table

#: A line with its line end, or the text after the last line end.
LINE = r"[^\n]*+\n|[^\n]++"
#: Marks that stand before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def _draws(id_col: str, salt: str) -> list[Column]:
    """Four numbers below 2^32 from a document's id; a null id counts as no text."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _literal(text: str) -> str:
    """A replacement that stands for ``text`` itself."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def _parts(output: Column, form: Column, marks: tuple[str, str, str]) -> Column:
    """Prefix, middle and suffix of an output that is not plain."""
    pieces = F.split(output, "|".join(f"\\Q{mark}\\E" for mark in marks), -1)
    at = lambda i: F.get(pieces, F.lit(i))
    first = form == PREFIX_FIRST
    return F.struct(F.when(first, at(1)).otherwise(at(2)).alias("prefix"), at(3).alias("middle"),
                    F.when(first, at(2)).otherwise(at(1)).alias("suffix"))


def fill_in_middle(docs: DataFrame, *, unit: str = LINE, marks: tuple[str, str, str] = MARKS, share: int = 100,
                   suffix_first: int = 50, salt: str = "7", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Append the rearranged text of each document as ``output``, with ``n`` (its units) and ``form``.

    ``share`` percent of the texts are cut, ``suffix_first`` percent of these
    put the suffix first (form ``spm``), the others the prefix (``psm``). The
    rest stays as it is (``plain``), and so do empty texts and those that hold
    one of ``marks``, which could not be told apart later. Null counts as an
    empty text. ``restored`` is the text put together again from ``output``;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts.

    The cut depends on the id alone: repeated rows are cut alike, and so are
    rows without an id. ``unit`` is a pattern without groups that matches a
    text from end to end. New columns replace input columns of the same name.
    """
    h1, h2, h3, h4 = _draws(id_col, salt)
    text = F.col("__text")
    rows = docs.withColumn("__text", F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))
    rows = rows.withColumn("__n", F.regexp_count(text, F.lit(unit)).cast("long"))
    cuts = F.col("__n") + 1
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(text, F.lit(mark))
    rows = rows.withColumns({
        "__from": F.least(h1 % cuts, h2 % cuts), "__to": F.greatest(h1 % cuts, h2 % cuts),
        "__form": F.when((text == "") | marked | (h3 % 100 >= share), PLAIN)
                   .when(h4 % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)})
    # Possessive quantifiers never go back, so the match is linear and needs no stack on texts of many units.
    times = lambda number: F.concat(F.lit(f"((?:{unit}){{"), number.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), times(F.col("__from")), times(F.col("__to") - F.col("__from")), F.lit("(.*+)"))
    p, s, m = map(_literal, marks)
    order = F.when(F.col("__form") == PREFIX_FIRST, f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    plain = F.col("__form") == PLAIN
    rows = rows.withColumn("__output", F.when(plain, text).otherwise(F.regexp_replace(text, pattern, order)))
    rows = rows.withColumn("__parts", F.when(~plain, _parts(F.col("__output"), F.col("__form"), marks)))
    part = lambda name: F.col(f"__parts.{name}")
    new = {"n": F.col("__n"), "form": F.col("__form"), "output": F.col("__output"),
           "prefix_chars": F.char_length(part("prefix")).cast("long"),
           "middle_chars": F.char_length(part("middle")).cast("long"),
           "restored": F.when(plain, F.col("__output")).otherwise(F.concat(part("prefix"), part("middle"), part("suffix")))}
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in new),
                       *(column.alias(name) for name, column in new.items()))


def documents_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at two line ends, with digests of the rearranged and the restored text."""
    cut = fill_in_middle(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2("restored", 256).alias("restored_sha256"))
