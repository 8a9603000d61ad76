"""CSV files whose quoted text may hold line breaks, read by many tasks whatever the size of a file."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.session import configure

# Text that starts outside quotes and ends inside them. A quote opens text only where a field begins.
OPEN = re.compile(r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+\Z')
CONTINUED, BEGUN = 0, 1


def ends_inside(line: str, inside: bool) -> bool:
    """Whether quoted text is open after a line, given whether it was before."""
    if '"' not in line:
        return inside
    return OPEN.match('"' + line if inside else line) is not None


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``start`` of the block, and ``line``; every reading of it cuts the files into the same blocks."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    session.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))  # else as many as there are cores by then
    return (session.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")))


def _open_blocks(lines: DataFrame) -> tuple[set[tuple[str, int]], bool]:
    """The blocks that begin inside quoted text, and whether any ends there."""
    def ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple[str, int], tuple[bool, bool]] = {}
        for frame in frames:
            for file, start, line in zip(frame["file"], frame["start"], frame["line"]):
                closed, opened = states.get((file, start), (False, True))
                states[file, start] = ends_inside(line, closed), ends_inside(line, opened)
        yield pd.DataFrame([(*block, *state) for block, state in states.items()], columns=["file", "start", "closed", "opened"])

    found, file, inside, unfinished = set(), None, False, False
    for row in lines.mapInPandas(ends, "file string, start long, closed boolean, opened boolean").orderBy("file", "start").collect():
        inside = inside and row.file == file
        if inside:
            found.add((row.file, row.start))
        file, inside = row.file, row.opened if inside else row.closed
        unfinished |= inside
    return found, unfinished


def read_quoted(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The records of all files, as text columns called ``names``, which every file's header must have in this order.

    Files are read in blocks of lines. A first pass finds the blocks that begin
    inside quoted text; records that lie in several blocks are put together
    afterwards. Lines end in a line feed, with or without a carriage return.
    """
    lines = _lines(spark, path)
    opened, unfinished = _open_blocks(lines)
    header = [name.lower() for name in names]

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, inside, part, held, headed = None, False, None, [], True
        columns = ["file", "start", "part", "record"]
        for frame in frames:
            out = []
            for file, start, line in zip(frame["file"], frame["start"], frame["line"]):
                if (file, start) != block:
                    if held:
                        out.append((*block, BEGUN if part is None else part, "\n".join(held)))
                    block, held, headed = (file, start), [], start > 0
                    inside = block in opened
                    part = CONTINUED if inside else None
                held.append(line)
                inside = ends_inside(line, inside)
                if inside:
                    continue
                record, held = "\n".join(held).removesuffix("\r"), []
                if not headed and record:
                    headed = True
                    if [name.lower() for name in next(csv.reader([record.removeprefix("\ufeff")]))] != header:
                        raise ValueError(f"the CSV header of {file} does not conform to the first file's: {record}")
                elif record or part is not None:
                    out.append((file, start, part, record))
                part = None
            yield pd.DataFrame(out, columns=columns).astype({"part": "Int64"})
        if held:
            yield pd.DataFrame([(*block, BEGUN if part is None else part, "\n".join(held))], columns=columns)

    pieces = lines.mapInPandas(records, "file string, start long, part long, record string")
    whole = pieces.where("part is null").select("record")
    if unfinished:
        number = F.sum("part").over(Window.partitionBy("file").orderBy("start", "part"))
        parts = F.array_sort(F.collect_list(F.struct("start", "part", "record")))
        whole = whole.unionByName(pieces.where("part is not null").withColumn("number", number).groupBy("file", "number")
                                  .agg(F.array_join(parts["record"], "\n").alias("record")).select("record"))
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    parsed = F.from_csv("record", schema, {"escape": '"', "multiLine": "true", "mode": "FAILFAST"})
    return whole.select(F.inline(F.array(parsed)))  # a generator, so that each record is parsed once
