"""Line deduplication by log templates: lines that other documents repeat, variable fields aside, are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEADING = 3
FIELDS = 5


def templates(line: Column, leading: int = LEADING, fields: int = FIELDS) -> Column:
    """Hashes of the templates that a line fits, as an array of bigint.

    A template is a leaf of a tree of fixed depth: the number of tokens, then
    the ``leading`` tokens, then the rest with one field left open. Runs of
    digits are variable wherever they stand. The rest is cut into ``fields``
    fields; each template leaves one of them open, but only if that is no more
    than one token in ``fields`` of the whole line. Lines that agree outside one
    field thus share a template.
    """
    tokens = F.split(F.regexp_replace(F.trim(line), "[0-9]+", "0"), " ")

    def leaves(row: Column) -> Column:
        count = F.size(row)
        rest = F.greatest(count - leading, F.lit(0))
        found = []
        for k in range(fields):
            begin, end = (F.floor(rest * j / fields).cast("int") + leading for j in (k, k + 1))
            open_field = (end > begin) & ((end - begin) * fields <= count)
            before = F.slice(row, F.lit(1), F.least(begin, count))
            after = F.slice(row, end + 1, F.greatest(count - end, F.lit(0)))
            found.append(F.when(open_field, F.xxhash64(count, F.lit(k), before, F.lit("*"), after))
                         .otherwise(F.xxhash64(count, F.lit(-1), row)))
        return F.array_distinct(F.array(*found))

    # The lambda binds the tokens once for all templates.
    return F.element_at(F.transform(F.array(tokens), leaves), 1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line whose template recurs across documents, except in the document with the smallest id that has it.

    Blank lines, of white space alone, always stay. Returns the rows and
    columns of ``docs`` with the remaining lines in ``text_col`` and their
    number dropped in ``dropped_lines`` (which replaces a column of that name).
    A document that loses all lines keeps an empty text. Null texts stay null.
    Rows that repeat an id are one document, and so are all rows without an id;
    those come last. Repeats within a document stay.
    """
    row = docs.select(F.struct(*(c for c in docs.columns if c != "dropped_lines")).alias("row"))
    text = F.col("row")[text_col]
    rows = row.select("row", F.coalesce(F.col("row")[id_col].cast("long"), F.lit(2 ** 63 - 1)).alias("doc"), F.xxhash64(text).alias("source"))
    lines = (rows.select("doc", "source", F.posexplode(F.split(text, "\n")).alias("at", "line"))
             .where(F.col("line").rlike(r"(?U)\S"))
             .select("doc", "source", "at", F.explode(templates(F.col("line"))).alias("template")))
    recurring = (lines.groupBy("template").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
                 .where("first_doc < last_doc").select("template", "first_doc"))
    dropped = (lines.join(recurring, "template").where("doc > first_doc")
               .groupBy("doc", "source").agg(F.array_sort(F.collect_set("at")).alias("gone")))
    # One byte per line up to the last one dropped, so a long text's lines are each looked up by place.
    gap = lambda at, k: at - F.when(k == 0, -1).otherwise(F.get("gone", k - 1)) - 1
    marks = F.array_join(F.transform("gone", lambda at, k: F.concat(F.repeat(F.lit("0"), gap(at, k)), F.lit("1"))), "")
    marked = rows.join(dropped.select("doc", "source", F.size("gone").alias("n_gone"), marks.cast("binary").alias("marks")), ["doc", "source"], "left")
    kept = F.filter(F.split(text, "\n"), lambda _, k: F.substring("marks", k + 1, F.lit(1)) != F.lit(b"1"))
    left = F.when(F.col("marks").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return marked.select(*((left if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "dropped_lines"),
                         F.coalesce("n_gone", F.lit(0)).alias("dropped_lines"))
