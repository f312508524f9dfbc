"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so only contiguous sequences of repeated lines are
indexed. In their suffix array, the occurrences of a run form a longest common prefix (LCP)
interval; all but the first are duplicates. By default every run qualifies, even a single short
line. Raising ``min_lines`` keeps shorter runs, unless they have at least ``min_chars`` characters.

Only built-in Spark expressions are used. Lines are shuffled as 128-bit hashes, never as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardledger.functions.columns import case_when, alias_columns, explode_rows
from wardledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    text_hash,
    wrap_rows,
)
from wardledger.llm.expressions import NON_WHITESPACE_PATTERN, let, total
from wardledger.llm.suffixes import rank_suffixes
from wardledger.operators.joins import lookup_join
from wardledger.operators.ordering import SlicedOrder
from wardledger.sources.scratch import materialize, materialize_with_cleanup

MIN_LINES = 1
MIN_CHARS = 50


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``text``, and add ``n_removed_lines``.

    All rows and other columns are preserved, but an existing ``n_removed_lines`` is overwritten.
    Blank lines are removed along with the preceding line. A text that loses all lines becomes
    empty. Null texts and rows with a null id are unchanged, and duplicate rows get the same result.
    """
    doc_runs = find_repeated_runs(docs, min_lines, min_chars)
    n_runs = doc_runs.agg(F.sum(size("runs"))).first()[0] or 0
    joined = wrap_rows(docs).join(
        broadcast_if_small(doc_runs, n_runs), list(DOC_KEY_COLUMNS), "left"
    )
    runs, text = col("runs"), col("row.text")

    def remove_runs(lines: Column) -> Column:
        def slice_lines(start: Column, end: Column) -> Column:
            return F.slice(lines, start + 1, greatest(end - start, lit(0)))

        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return concat_ws("\n", flatten(zip_with(starts, ends, slice_lines)))

    def count_newly_removed(run: Column, idx: Column) -> Column:
        return run["end"] - greatest(run["start"], get(runs, idx - 1)["end"])

    n_removed = total(transform(runs, count_newly_removed))
    deduped_text = when(runs.isNull(), text).otherwise(
        let(_split_lines(text), remove_runs)
    )
    row = col("row").withField("text", deduped_text)
    row = row.withField("n_removed_lines", zeroifnull(n_removed))
    return joined.select(row.alias("row")).select("row.*")


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the key of each document with duplicate lines, and the ``runs`` that cover them.

    A line is a duplicate if it lies in a qualifying run that also occurs earlier, ordered by
    ``doc_id`` and then position. Lines are compared exactly. A run has a ``start`` and an
    exclusive ``end``; blank lines are not numbered.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _runs(docs, min_lines, min_chars), "runs"
    )


def _runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    symbols = _find_repeated_lines(docs, min_lines, min_chars)
    ranked = rank_suffixes(symbols, [*DOC_KEY_COLUMNS, "stretch"], "start")
    position = struct(*DOC_KEY_COLUMNS, "start")
    suffix_array = ranked.suffix_array(
        first=F.min(position), needs=F.min("needs"), n=count("*")
    )

    # The suffix array has a row per distinct suffix. Each later occurrence is a full duplicate.
    qualifying = ranked.rows.filter(col("length") >= col("needs"))
    repeated = suffix_array.rows.filter("n > 1").select("key", "first", "n")
    equal_suffixes = lookup_join(qualifying, repeated, ["key"], "inner", counted="n")
    duplicates = equal_suffixes.filter(position != col("first")).select(
        *DOC_KEY_COLUMNS, "start", "length"
    )
    duplicates = duplicates.unionByName(
        _find_lcp_interval_repeats(suffix_array, min_lines)
    )

    runs = duplicates.select(
        *DOC_KEY_COLUMNS, "start", expr("int(start + length)").alias("end")
    )
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", desc("end"))
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_runs = runs.withColumn("reached", zeroifnull(prev_max_end)).filter(
        "end > reached"
    )
    sorted_runs = sort_array(collect_list(struct("start", "end")))
    return maximal_runs.groupBy(*DOC_KEY_COLUMNS).agg(sorted_runs.alias("runs"))


def _split_lines(text: Column) -> Column:
    """Split text into lines, keeping blank lines attached to the preceding non-blank line."""
    return split(text, rf"\n(?=[\x20\x09\x0B-\x0D]*+{NON_WHITESPACE_PATTERN})")


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return non-unique lines, each with the minimum length of a run starting there (``needs``)."""
    line = col("line")
    hashed = (
        docs.filter(isnotnull("doc_id"))
        .select("doc_id", text_hash(), "text")
        .select(
            *DOC_KEY_COLUMNS,
            posexplode(_split_lines(col("text"))).alias("start", "line"),
        )
        .withColumn("line", substring_index(line, "\n", 1))
        .filter((col("start") > 0) | line.rlike(NON_WHITESPACE_PATTERN))
        .select(
            *DOC_KEY_COLUMNS,
            "start",
            length(line).alias("chars"),
            xxhash64(line).alias("high"),
            xxhash64(lit(1), line).alias("low"),
        )
    )
    hashed = materialize(hashed, "lines")
    repeated = hashed.groupBy("high", "low").count().filter("count > 1")
    ids = materialize(
        repeated.withColumn("symbol", monotonically_increasing_id()), "line-ids"
    )
    lines = lookup_join(hashed, ids, ["high", "low"], "inner", counted="count")
    # Deduplicate rows in the same shuffle by document that the window functions already require.
    line_set = collect_set(struct("start", "chars", "symbol")).alias("lines")
    lines = (
        lines.groupBy(*DOC_KEY_COLUMNS)
        .agg(line_set)
        .select(*DOC_KEY_COLUMNS, inline("lines"))
    )

    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    lines = lines.withColumn("stretch", col("start") - row_number().over(doc_window))
    sequence_window = Window.partitionBy(*DOC_KEY_COLUMNS, "stretch")
    min_length_cases = (
        (
            F.sum("chars").over(sequence_window.orderBy("start").rowsBetween(0, offset))
            >= min_chars,
            offset + 1,
        )
        for offset in range(min_lines - 1)
    )
    return lines.withColumns(
        {
            "length": F.max("start").over(sequence_window) - col("start") + 1,
            "needs": case_when(min_length_cases, min_lines),
        }
    ).drop("chars")


def _find_lcp_interval_repeats(suffix_array: SlicedOrder, min_lines: int) -> DataFrame:
    """Return all but the earliest suffix of each LCP interval, with the common prefix ``length``.

    Intervals at depth ``d`` end where fewer than ``d`` lines are shared. Depths beyond
    ``min_lines`` are redundant, since a longer run is covered by the runs that start inside it.
    """
    depths = range(1, min_lines + 1)
    depth = col("depth")
    lcp = col("lcp")
    end_flags = {f"ends_{d}": (lcp < d).cast("long") for d in depths}
    interval_ids = [
        (d, col(f"ends_{d}_so_far") - end_flags[f"ends_{d}"]) for d in depths
    ]
    members = (
        suffix_array.running_totals(**end_flags)
        .select(
            "first",
            "needs",
            "length",
            "lcp",
            explode_rows(["depth", "interval"], interval_ids),
        )
        .filter(depth.between(col("needs"), col("length")))
        .withColumn("length", when(lcp >= depth, lcp).otherwise(col("length")))
    )
    members = materialize(members.drop("needs", "lcp"), "intervals")
    intervals = (
        members.groupBy("depth", "interval")
        .agg(
            *alias_columns(
                {"origin": F.min("first"), "length": F.min("length"), "n": count("*")}
            )
        )
        .filter("n > 1")
    )
    occurrences = lookup_join(
        members.drop("length"), intervals, ["depth", "interval"], "inner"
    )
    return occurrences.filter(col("first") != col("origin")).select("first.*", "length")
