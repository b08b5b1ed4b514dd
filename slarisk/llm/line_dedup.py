"""Delete repeated runs of lines: prefix doubling over sequences of line ids.

Every line starts a suffix of its text's line sequence.  Prefix doubling names the first 1,
2, 4, ... lines of each suffix, each name made of two names of half the length; equal names
mean equal lines.  From these comes the name of any prefix.  Suffixes that are equal over a
given prefix form one interval of common prefixes in the suffix array; for deleting copies
only the first member matters, so intervals are groups by name and the order between them is
never needed.

A repeated run that is worth deleting holds so many words.  Any such run is covered by its
shortest prefixes and its shortest suffixes with that many words, taken from each of its
lines.  So two names for each line find all maximal runs, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slarisk.llm.storage import saved


def _shortest_runs(lines: DataFrame, column: str, levels: int, min_words: int, backward: bool) -> tuple[DataFrame, Column]:
    """For each line of ``column`` (hash, words) the shortest run from there with ``min_words`` words.

    Returns the frame with helper columns, and an array of (name, steps): the run's name and the
    lines after the first; the name is null if the text ends before.
    """
    side = "b" if backward else "f"
    sequence = F.reverse(column) if backward else F.col(column)
    lines = lines.withColumn(f"{side}0", F.transform(sequence, lambda x: F.struct(x["hash"].alias("name"), x["words"].alias("words"))))
    for k in range(levels):
        half = F.col(f"{side}{k}")

        def double(x: Column, i: Column) -> Column:
            other = F.get(half, i + (1 << k))
            return F.struct(F.xxhash64(x["name"], other["name"]).alias("name"), (x["words"] + F.coalesce(other["words"], F.lit(0))).alias("words"))

        lines = lines.withColumn(f"{side}{k + 1}", F.transform(half, double))
    none = F.struct(F.lit(1 if backward else 0).cast("long").alias("name"), F.lit(0).alias("words"), F.lit(0).alias("steps"))
    lines = lines.withColumn(f"{side}_run", F.transform(f"{side}0", lambda x: none))
    for k in reversed(range(levels + 1)):
        block = F.col(f"{side}{k}")

        def extend(run: Column, i: Column) -> Column:
            more = F.get(block, i + run["steps"])
            longer = F.struct(F.xxhash64(run["name"], more["name"]).alias("name"), (run["words"] + more["words"]).alias("words"), (run["steps"] + (1 << k)).alias("steps"))
            return F.when(longer["words"] < min_words, longer).otherwise(run)

        lines = lines.withColumn(f"{side}_run", F.transform(f"{side}_run", extend))
    first = F.col(f"{side}0")

    def close(run: Column, i: Column) -> Column:
        last = F.get(first, i + run["steps"])
        return F.struct(F.when(last["name"].isNotNull(), F.xxhash64(run["name"], last["name"])).alias("name"), run["steps"].alias("steps"))

    return lines, F.transform(f"{side}_run", close)


def delete_repeated_lines(docs: DataFrame, min_words: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted from its texts.

    A line goes if it lies in a run of lines of one text, ``min_words`` words or more in all, that
    also starts earlier: in a text with a smaller id, or earlier in the same text.  By default that
    is every repeated line, as the most frequent boilerplate is short.  Lines end with a newline;
    blank lines are skipped in comparisons and stay.  Words are counted by the blanks between them.

    All columns stay as they are but for the text; ``n_lines_deleted`` is added, or replaced.  Null
    texts stay null, empty ones empty.  Rows without an id stay whole.  Rows with equal ids are one
    document: equal texts don't repeat each other.
    """
    levels = max(1, min_words).bit_length()
    rows = docs.select(F.col(id_column).alias("id"), F.split(text_column, "\n").alias("lines")).where("id is not null and lines is not null")
    words = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1
    told = F.transform("lines", lambda x, i: F.struct(F.xxhash64(x).alias("hash"), words(F.trim(x)).alias("words"), i.alias("at"), F.trim(x).alias("text")))
    told = F.transform(F.filter(told, lambda x: x["text"] != ""), lambda x: x.dropFields("text"))
    rows = rows.select("id", told.alias("told"))
    forward, ahead = _shortest_runs(rows, "told", levels, min_words, False)
    both, behind = _shortest_runs(forward, "told", levels, min_words, True)
    last = F.size("told") - 1
    runs = F.concat(
        F.transform(ahead, lambda r, i: F.struct(r["name"].alias("name"), i.alias("first"), (i + r["steps"]).alias("last"))),
        F.transform(behind, lambda r, i: F.struct(r["name"].alias("name"), (last - i - r["steps"]).alias("first"), (last - i).alias("last"))),
    )
    # explode_outer: for explode, Spark would compute all of the above a second time to filter on it.
    runs = both.select("id", "told", F.explode_outer(runs).alias("r")).where("r.name is not null")
    at = lambda i: F.get(F.col("told"), F.col(i))["at"].alias(i.split(".")[1])
    runs = saved(runs.select("id", "r.name", at("r.first"), at("r.last")), "line-runs")

    place = F.struct("id", "first")
    firsts = runs.groupBy("name").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest").drop("latest")
    later = runs.join(saved(firsts, "first-line-runs"), "name").where(place > F.col("earliest"))
    gone = later.groupBy("id").agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("gone"))

    own = docs.select(F.col(id_column).alias("id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    own = own.join(gone, "id", "left").withColumn("lines", F.split(F.col("row")[text_column], "\n"))
    blank = F.filter(F.transform("lines", lambda x, i: F.when(F.trim(x) == "", i)), lambda i: i.isNotNull())
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.array_except("gone", blank))
    text = F.when(F.col("gone").isNull(), F.col("row")[text_column]).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    deleted = F.when(F.col("gone").isNull(), 0).otherwise(F.size("lines") - F.size(kept))
    columns = [text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_deleted"]
    return own.select(*columns, deleted.cast("long").alias("n_lines_deleted"))
