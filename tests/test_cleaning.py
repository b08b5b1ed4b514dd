"""Cleaning tickets, and what was known when they opened."""

from __future__ import annotations

import datetime
import glob
import random

from pyspark.sql import functions as F

from compare import assert_same_rows
from slarisk import jobs
from slarisk.plans.cleaning import clean_tickets
from slarisk.plans.opening_features import features_at_opening
from slarisk.sources.exports import EXPORT_COLUMNS
from slarisk.sources.files import read_ticket_csv

# Made-up spellings: urgency, level, category, contractor, SLA, delay, flag; then what they become.
SPELLINGS = [
    (("\u2003EMERGENCY\n", 0, " El\u00a0", "fm01\t", 3.0, 0.25, 0), ("Emergency", 2, "el", "FM01", 3.0, 0.25, 1)),
    (("urgent", 1, "\u3000", "stra\u00dfe", 4.0, float("nan"), 1), ("Urgency", 1, None, "STRASSE", None, None, 1)),
    ((None, 3, "zz", "", float("nan"), None, 7), (None, None, "zz", None, None, None, None)),
    (("No  emergency", None, None, None, 0.75, -1.0, 1), (None, None, None, None, 0.75, -1.0, 0)),
    (("no Emergency", 2, "a b", "x\u200b", 240.0, 0.0, None), ("No emergency", 0, "a b", "X\u200b", 240.0, 0.0, 0)),
]


def test_spellings(spark):
    told = ["urgency", "urgency_level", "macro_category", "management", "sla_hours", "delay_hours", "is_delayed"]
    schema = "ticket_id long, urgency string, urgency_level int, macro_category string, management string, sla_hours double, delay_hours double, is_delayed int"
    rows = spark.createDataFrame([(i, *given) for i, (given, _) in enumerate(SPELLINGS)], schema)
    for c in EXPORT_COLUMNS.values():
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(1))
    once = clean_tickets(rows)
    expected = [want for _, want in SPELLINGS]
    assert [tuple(r) for r in once.orderBy("ticket_id").select(told).collect()] == expected
    assert clean_tickets(once).orderBy("ticket_id").collect() == once.orderBy("ticket_id").collect()


def test_cleaned_csv_reads_back(spark, odd_dir):
    cleaned = jobs.clean_ticket_history(spark, odd_dir)
    (folder,) = glob.glob(jobs.area(spark, odd_dir, "clean_tickets_csv", "*"))[-1:]
    read = read_ticket_csv(spark, folder)
    assert read.columns == cleaned.columns
    assert_same_rows([tuple(r) for r in read.collect()], [tuple(r) for r in cleaned.collect()], "CSV")


def test_outcomes_stay_unknown_until_tickets_close(spark, odd_dir):
    current = jobs.current_tickets(spark, odd_dir)
    chosen = current.where("is_delayed is not null and closed_at >= opened_at").orderBy("opened_at", "ticket_id").first()
    changed = current.withColumn("is_delayed", F.when(F.col("ticket_id") == chosen.ticket_id, 1 - F.col("is_delayed")).otherwise(F.col("is_delayed")))
    before, after = ({r.ticket_id: r for r in features_at_opening(df).collect()} for df in (current, changed))
    later = {r.ticket_id for r in current.where(F.col("opened_at") > F.lit(chosen.closed_at)).collect()}
    differ = {i for i in before if before[i] != after[i]}
    assert differ and differ <= later


def test_features_equal_a_count_over_all_tickets(spark):
    # Made-up tickets with few moments, missing values, closing times before the opening and one ticket twice.
    pick, start = random.Random(5), datetime.datetime(2023, 3, 1, 22)
    moment = lambda: start + datetime.timedelta(hours=pick.randrange(50))
    rows = [(i, pick.choice(["a", "b", None]), pick.choice([1, 2, None]), moment(), pick.choice([moment(), None]), pick.choice([0, 1, None])) for i in range(80)]
    rows += [rows[0], (80, "a", 1, None, moment(), 1)]

    def features(of: int, key, opened_at) -> tuple:
        if key is None or opened_at is None:
            return None, None, None
        same = [r for r in rows if (r[of] or ("UNK" if of == 1 else None)) == key]
        closed = [r for r in same if r[4] and max(r[4], r[3] or r[4]) < opened_at]
        flags = [r[5] for r in closed if r[5] is not None]
        opened = sum(r[3] is not None and r[3] < opened_at for r in same)
        return opened - len(closed), len(closed), 100.0 * sum(flags) / len(flags) if flags else None

    expected = [(r[0], *features(1, r[1] or "UNK", r[3]), *features(2, r[2], r[3])) for r in rows]
    schema = "ticket_id long, management string, building_id long, opened_at timestamp, closed_at timestamp, is_delayed int"
    assert_same_rows([tuple(r) for r in features_at_opening(spark.createDataFrame(rows, schema)).collect()], expected, "features")


def test_features_join_tickets_with_days_only(spark, small_dir):
    current = spark.read.parquet(f"{small_dir}/tickets.parquet")
    plan = features_at_opening(current)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join " in line for line in plan.splitlines()) == 2  # the days of contractors, and those of buildings
