"""Deletes later copies of line runs that repeat within or across documents, by SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shorter runs, such as a lone bracket, a number or "yes", repeat without being copies.
MIN_CHARS = 4


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``digest``, ``runs``: line runs of each text that also stand earlier in the corpus.

    Runs are given by their first and last line, from 0. Blank lines do not count; those
    after a run belong to it. Runs of at least ``min_chars`` characters that are not blank count.
    The earliest copy of a run is the original; where a later one overlaps it, only the lines after it are given.
    The shortest runs that begin and that end at each line together cover every longer repeated
    run, so these are all that has to be exchanged, one row each. Their ids come from doubling: a
    line's id names one line, and the ids of two neighbouring runs of 2^k lines name the run of 2^(k+1).
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, at: F.struct(
        F.md5(line.cast("binary")).alias("id"), at.alias("line"),
        F.char_length(F.regexp_replace(line, r"\s+", "")).alias("chars"))), lambda x: x["chars"] > 0)
    rows = _keyed(docs).withColumn("lines", lines).filter(F.size("lines") > 0).select(
        "doc_id", "digest", F.col("lines.id").alias("id0"), F.col("lines.chars").alias("chars"), F.col("lines.line").alias("line"))
    levels = max(1, min_chars).bit_length()  # a run of min_chars characters needs at most as many lines
    for k in range(1, levels):
        ids, half = F.col(f"id{k - 1}"), 1 << (k - 1)
        rows = rows.withColumn(f"id{k}", _doubled(ids, half))

    def length(at: Column, step: int) -> Column:
        """Lines from ``at`` on, forwards or backwards, until they hold enough characters; null if they never do."""
        total, out = F.lit(0), F.lit(None).cast("int")
        sums = []
        for i in range(min_chars):
            total = total + F.coalesce(F.when(at + i * step >= 0, F.get("chars", at + i * step)), F.lit(0))
            sums.append(total)
        for i in reversed(range(min_chars)):
            out = F.when(sums[i] >= min_chars, i + 1).otherwise(out)
        return out

    def name(start: Column, n: Column) -> Column:
        """Two overlapping runs of 2^k lines name the run of n lines that they cover."""
        out = F.lit("")
        for k in range(levels):
            ids = F.col(f"id{k}")
            out = F.when(n >= 1 << k, F.concat(F.get(ids, start), F.get(ids, start + n - (1 << k)))).otherwise(out)
        return F.unhex(F.md5(F.concat(n.cast("string"), out).cast("binary")))

    at = F.sequence(F.lit(0), F.size("chars") - 1)
    ahead = F.transform(at, lambda i: F.struct(i.alias("start"), length(i, 1).alias("n")))
    back = F.transform(at, lambda i: F.struct((i - length(i, -1) + 1).alias("start"), length(i, -1).alias("n")))
    spans = F.filter(F.array_union(ahead, back), lambda s: s["n"].isNotNull())
    named = F.transform(spans, lambda s: F.struct(
        F.get("line", s["start"]).alias("first_line"), _last_line(s["start"] + s["n"]).alias("last_line"),
        name(s["start"], s["n"]).alias("run")))
    runs = rows.select("doc_id", "digest", F.explode(named).alias("s")).select("doc_id", "digest", "s.*")
    place = F.struct("doc_id", "digest", "first_line", "last_line")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("digest").eqNullSafe(F.col("first.digest"))
    start = F.when(same_text, F.greatest("first_line", F.col("first.last_line") + 1)).otherwise(F.col("first_line"))
    return (runs.withColumn("first", F.min(place).over(Window.partitionBy("run"))).filter(place > F.col("first"))
            .withColumn("first_line", start).filter("first_line <= last_line")
            .groupBy("doc_id", "digest").agg(F.collect_set(F.struct("first_line", "last_line")).alias("runs")))


def _last_line(following: Column) -> Column:
    """The line before the next one that is not blank; the last such line at the end of the text."""
    return F.coalesce(F.get("line", following) - 1, F.get("line", following - 1))


def _doubled(ids: Column, half: int) -> Column:
    """Ids of runs twice as long as the runs of ``half`` lines that ``ids`` name."""
    return F.transform(ids, lambda x, at: F.md5(F.concat(x, F.coalesce(F.get(ids, at + half), F.lit(""))).cast("binary")))


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids alone may repeat; with the text's hash they tell texts apart."""
    return docs.withColumn("digest", F.xxhash64("text"))


def delete_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` without later copies of repeated line runs, and ``n_deleted``, the lines deleted.

    The earliest copy stays: that of the smallest ``doc_id``, then the first in its text.
    Lines compare exactly; blank lines within and after a deleted run go with it. A null text stays null and
    an empty one empty. Rows without an id count as earliest; rows that repeat both id and text are one document, and each
    of them is returned with the same result. All other columns stay as they are; an earlier ``n_deleted`` is replaced.
    """
    runs = repeated_runs(docs.select("doc_id", "text"), min_chars).alias("r")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"), F.struct(*docs.columns).alias("row")).alias("d")
    joined = rows.join(runs, F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.digest") == F.col("r.digest")), "left")
    lines = F.split("text", "\n")
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first_line"], r["last_line"]))))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda at: F.get(lines, at))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select("text", "row", gone.alias("gone")).select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_deleted"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_deleted"))
