"""Read the records of large CSV files with many tasks.

A line break ends a record only outside quotes, and whether a place is inside quotes depends
on all quotes before it.  So the quotes are counted first, for each part of a file that Spark
gives to a task.  Running totals over the parts (one row each) then say for every part if it
starts inside quotes, and each task finds the records of its part by itself.  Records that lie across parts
are put together from their pieces, at most two for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEMA = "file string, place long, piece int, header boolean, record string"


def _cutter(inside: dict[tuple[str, int], bool]):
    """file, start of the part, line -> records; pieces are 0 (the start of one) or -1 (what continues one from before)."""

    def join(lines: pa.Array, starts: np.ndarray) -> pa.Array:
        cuts = pa.array(np.append(starts, len(lines)).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(cuts, lines), "\n")

    def rows(file: str, place: int, piece: int | None, header: bool, records: pa.Array) -> pa.RecordBatch:
        same = [pa.array([x], t).take(pa.array(np.zeros(len(records), np.int32))) for x, t in ((file, pa.string()), (place, pa.int64()), (piece, pa.int32()), (header, pa.bool_()))]
        return pa.RecordBatch.from_arrays([*same, records], names=["file", "place", "piece", "header", "record"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, quoted, open_lines, piece, first = None, False, [], None, False

        def close() -> Iterator[pa.RecordBatch]:
            if open_lines:
                yield rows(*part, piece, first, join(pa.concat_arrays(open_lines), np.zeros(1, int)))

        for batch in batches:
            files, places = batch.column(0), batch.column(1).to_numpy()
            changed = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False))) if len(places) else []
            for a, b in zip(changed, [*changed[1:], len(places)]):
                if (now := (files[a].as_py(), int(places[a]))) != part:
                    yield from close()
                    part, open_lines, quoted = now, [], inside[now]
                    piece, first = (-1 if quoted else 0), now[1] == 0
                lines = batch.column(2).slice(a, b - a)
                odd = pc.count_substring(lines, '"').to_numpy() % 2 == 1
                before = np.append(quoted, quoted ^ (np.cumsum(odd) % 2 == 1))  # inside quotes before each line, and at the end
                starts, quoted = np.flatnonzero(~before[:-1]), bool(before[-1])
                if not len(starts):
                    open_lines.append(lines)
                    continue
                if starts[0]:
                    open_lines.append(lines.slice(0, starts[0]))
                if open_lines:
                    # What a part holds of a record from before ends here; a record that starts in it is whole.
                    yield rows(*part, -1 if piece == -1 else None, first, join(pa.concat_arrays(open_lines), np.zeros(1, int)))
                    first = False
                records = join(lines.slice(starts[0]), starts - starts[0])
                if first and len(records) > 1:
                    yield rows(*part, None, True, records.slice(0, 1))
                    records, first = records.slice(1), False
                # The last one may go on in the next batch, or in the next part.
                yield rows(*part, None, False, records.slice(0, len(records) - 1))
                open_lines, piece = [records.slice(len(records) - 1)], 0
        yield from close()

    return cut


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``header`` and ``record`` (its text as written) for each record of the CSV files at ``path``.

    ``header`` marks the first record of a file.  Empty lines between records are left out.
    Lines end with a line feed, or with a carriage return before it.  A quote that is never closed makes the
    rest of its file one record.  Compressed files are read by one task each.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("place"), "value"
    )
    quotes = lines.groupBy("file", "place").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.select("file", "place", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    found = lines.mapInArrow(_cutter({(r["file"], r["place"]): r["inside"] for r in inside.toLocalIterator()}), _SCHEMA)

    whole = found.where("piece is null").select("file", "header", "record")
    so_far = Window.partitionBy("file").orderBy("place", "piece")
    pieces = found.where("piece is not null").withColumn("number", F.sum(F.when(F.col("piece") == 0, 1).otherwise(0)).over(so_far))
    joined = pieces.groupBy("file", "number").agg(
        F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("place", "piece", "record"))).alias("parts")
    )
    joined = joined.select("file", "header", F.array_join("parts.record", "\n").alias("record"))
    ended = F.regexp_replace("record", "\r$", "")
    return whole.union(joined).withColumn("record", ended).where("record <> ''")
