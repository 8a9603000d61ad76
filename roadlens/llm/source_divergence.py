"""How the sources of each language differ in their words: an index built in one pass over the texts, then compared source by source.

Each task counts words in memory until a block is full and passes it on as a
sorted run. The runs are dealt out by word, Spark's sort merges those of each
shard, and adding up what stands side by side gives every word's postings.
Two sources are first compared as if neither had any word; corrections
for the words that one or both have are added to that.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

# A word is a run of ASCII letters and characters beyond ASCII; only ASCII letters have their case changed.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SCALE = 1_000_000_000
# Words come first: rows that differ early are sorted fast.
RUN = pa.schema([("term", pa.binary()), ("lang", pa.string()), ("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
POSTINGS = "lang string, term binary, n long, sources array<struct<source: string, n: long>>"


def _words(text: str, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The text's words, a bounded block of text at a time."""
    data, at = text.encode().translate(WORD_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + block)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def sorted_runs(docs: DataFrame, most_terms: int = 300_000, most_text: int = 1 << 26) -> DataFrame:
    """Counts of each word by language and source, as runs in word order; a run ends where its words or their text fill the block."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(Counter)
        holders: dict = defaultdict(Counter)

        def run() -> pa.Table:
            parts = [RUN.empty_table()]
            for (lang, source), words in counts.items():
                docs = map(holders[lang, source].__getitem__, words)
                parts.append(pa.table([pa.array(words, pa.binary()), pa.repeat(lang, len(words)), pa.repeat(source, len(words)),
                                       pa.array(words.values(), pa.int64()), pa.array(docs, pa.int64())], schema=RUN))
            counts.clear()
            holders.clear()
            return pa.concat_tables(parts).sort_by([(name, "ascending") for name in RUN.names[:3]])

        read = held = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                lang, source, text, seen = lang.as_py(), source.as_py(), text.as_py(), set()
                group = counts[lang, source]
                held -= len(group)
                for words in _words(text):
                    group.update(words)
                    seen.update(words)
                held += len(group)
                read += len(text)
                holders[lang, source].update(seen)
                if held >= most_terms or read >= most_text:
                    yield from run().to_batches(max_chunksize=100_000)
                    read = held = 0
        yield from run().to_batches(max_chunksize=100_000)

    return docs.select("lang", "source", "text").mapInArrow(runs, "term binary, lang string, source string, n long, docs long")


def _starts(table: pa.Table, names: list[str]) -> np.ndarray:
    """Where a sorted table's rows differ in ``names`` from the row before; the first row does."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in names:
        column = table[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def merged_postings(runs: DataFrame, least_docs: int) -> DataFrame:
    """Each word that ``least_docs`` or more of its language's documents have: its occurrences, in all and by source."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = RUN.empty_table()

        def postings(table: pa.Table) -> pa.RecordBatch:
            first = _starts(table, ["lang", "term"])
            n, docs = (table[c].to_numpy() for c in ("n", "docs"))
            kept = np.add.reduceat(docs, first) >= least_docs
            ends = np.append(first, len(table))
            rows = np.repeat(kept, np.diff(ends))
            sources = pa.StructArray.from_arrays([table["source"].combine_chunks().filter(pa.array(rows)), pa.array(n[rows])], ["source", "n"])
            offsets = np.append(0, np.cumsum(np.diff(ends)[kept])).astype(np.int32)
            words = table.select(["lang", "term"]).take(pa.array(first[kept])).combine_chunks()
            return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in words.columns), pa.array(np.add.reduceat(n, first)[kept]),
                                               pa.ListArray.from_arrays(pa.array(offsets), sources)], ["lang", "term", "n", "sources"])

        for batch in batches:
            table = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(RUN)])
            if len(table):
                same = _starts(table, RUN.names[:3])
                sums = [pa.array(np.add.reduceat(table[c].to_numpy(), same)) for c in ("n", "docs")]
                table = pa.table([*table.select(RUN.names[:3]).take(pa.array(same)).columns, *sums], schema=RUN)
            last = _starts(table, ["lang", "term"])[-1] if len(table) else 0
            if last:
                yield postings(table.slice(0, last))
            held = table.slice(last)
        if len(held):
            yield postings(held)

    return runs.repartition("lang", "term").sortWithinPartitions(*RUN.names[:3]).mapInArrow(merged, POSTINGS)


def share(count: Column, total: Column) -> Column:
    """``1 + floor(SCALE * (count + 1) / total)`` in whole numbers, three digits at a time so that large counts do not overflow."""
    rest, found = count + 1, F.lit(0).cast("long")
    for _ in range(3):
        found, rest = found * 1000 + F.call_function("div", rest * 1000, total), rest * 1000 % total
    return found + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources that share words: what must be added to the corrections made for each of them alone.

    Takes ``lang`` and, for each word, the list of (source, its share, its share of a word that it lacks).
    """
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in batches:
        lang, lists = batch.column(0).dictionary_encode(), batch.column(1)
        word = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        source, p, none = lists.flatten().flatten()
        source, p, none = source.dictionary_encode(), p.to_numpy(), none.to_numpy()
        count = max(len(source.dictionary), 1)
        own = lang.indices.to_numpy()[word].astype(np.int64) * count + source.indices.to_numpy()
        keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        at, step = np.arange(len(word)), 0
        while len(at):
            step += 1
            at = at[at + step < len(word)]
            at = at[word[at] == word[at + step]]
            for i, j in ((at, at + step), (at + step, at)):
                more = apart(p[i], p[j]) - apart(p[i], none[j]) - apart(none[i], p[j]) + apart(none[i], none[j])
                key, place = np.unique(own[i] * count + own[j] % count, return_inverse=True)
                sums = np.zeros(len(key), np.int64)
                np.add.at(sums, place, more)
                keys.append(key)
                values.append(sums)
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.zeros(len(key), np.int64)
        np.add.at(sums, place, np.concatenate(values))
        yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(key // count ** 2)), source.dictionary.take(pa.array(key // count % count)),
                                          source.dictionary.take(pa.array(key % count)), pa.array(sums)], ["lang", "source", "item", "value"])


def compare_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", least_docs: int = 3,
                    top: int = 200) -> DataFrame:
    """Rank, for every source of a language, the other sources and its own words by how far they diverge.

    A language keeps the words that ``least_docs`` of its documents have. A
    source's share of a word is its smoothed part of all kept words' occurrences
    in billionths; two shares p and q are (p - q)^2 / q apart, in whole numbers.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source with the sum over all kept words, part
    ``term`` the ``top`` words that the source uses more than its language does.

    Null texts, languages and sources count as empty strings. Repeated rows are
    documents of their own. A source without words is compared like any other,
    and one that is alone in its language has no ``pair`` rows. Other columns are
    not read; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    words = merged_postings(sorted_runs(texts), least_docs).checkpoint()
    postings = words.select("lang", "term", F.col("n").alias("in_lang"), F.inline("sources").alias("source", "n"))
    kept = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    groups = (texts.select("lang", "source").distinct().join(postings.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(kept, "lang", "left").na.fill(0, ["n", "terms", "lang_n"])
              .select("lang", "source", "terms", (F.col("n") + F.col("terms")).alias("total"), (F.col("lang_n") + F.col("terms")).alias("lang_total"))
              .withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"))).otherwise(1)).checkpoint())
    shares = postings.join(groups, ["lang", "source"]).select("lang", "source", "term", "none", share(F.col("n"), F.col("total")).alias("p"),
                                                              share(F.col("in_lang"), F.col("lang_total")).alias("q"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    unlike = F.col("source") != F.col("item")
    none, other, p = F.col("none"), F.col("other"), F.col("p")
    towards = lambda source, item, more: F.struct(F.col(source).alias("source"), F.col(item).alias("item"), (F.col("words") * more).alias("value"))
    bare = groups.join(others, "lang").where(unlike).select("lang", "source", "item", (F.col("terms") * distance(none, other)).alias("value"))
    alone = (shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("words")).join(others, "lang").where(unlike)
             .select("lang", F.inline(F.array(towards("source", "item", distance(p, other) - distance(none, other)),
                                              towards("item", "source", distance(other, p) - distance(other, none))))))
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("sources")).select("lang", "sources")
            .mapInArrow(_meetings, "lang string, source string, item string, value long"))
    pair = bare.unionByName(alone).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    term = shares.where("p > q").select("lang", "source", "term", distance(p, F.col("q")).alias("value"))

    def ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), item))
        return rows.withColumn("rank", place).select("lang", "source", F.lit(part).alias("part"), F.col(item).cast("string").alias("item"), "value", "rank")

    return ranked(pair, "pair", "item").unionByName(ranked(term, "term", "term").where(F.col("rank") <= top))
