"""Laws and brute-force comparisons on small generated inputs."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickbars.functions.markers import marker_span
from tickbars.operators import (
    bars,
    dedup_keep_latest,
    five_minute_bars,
    number_rows,
    one_minute_bars,
    rows_at_ids,
    superseded_rows,
)
from tickbars.operators.ordering import bar_order
from tickbars.operators.rollups import latest_ids

TICK_SCHEMA = "id long, code string, value double, datetime timestamp_ntz"


def bag(df):
    """All rows as tuples, in a NULL-safe order."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def brute_span(text, start, end):
    """Plain-Python marker search: first start, then first end after it."""
    if text is None:
        return None, None
    s = text.find(start)
    if s < 0:
        return None, "start"
    e = text.find(end, s + len(start))
    if e < 0:
        return None, "end"
    return text[s + len(start):e], None


ALPHABET = st.sampled_from(list("ab<>/株\n"))


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.tuples(st.text(ALPHABET, max_size=12), st.text(ALPHABET, max_size=3), st.text(ALPHABET, max_size=3)), min_size=1, max_size=8)
)
def test_marker_span_matches_brute_force(spark, cases):
    for text, start, end in cases:
        df = spark.createDataFrame([(text,)], "t string")
        content, missing = marker_span(F.col("t"), start, end)
        got = tuple(df.select(content, missing).first())
        assert got == brute_span(text, start, end), (text, start, end)


def random_ticks(seed: int, n: int = 400, with_nulls: bool = True):
    rng = random.Random(seed)
    base = dt.datetime(2027, 1, 4, 9, 0)
    rows = []
    ids = rng.sample(range(1, 10 * n), n)
    for i in ids:
        when = base + dt.timedelta(minutes=rng.randrange(0, 90), seconds=rng.choice([0, 0, 0, 15, 59]))
        if with_nulls and rng.random() < 0.03:
            when = None
        value = None if rng.random() < 0.05 else float(rng.randrange(900, 1100))
        rows.append((i, rng.choice(["AAA", "BBB", "CCC"]), value, when))
    return rows


def brute_bars(rows, width=None, order="arrival"):
    groups = {}
    for i, code, value, when in rows:
        key = when
        if width is not None and when is not None:
            key = when.replace(minute=when.minute - when.minute % width, second=0, microsecond=0)
        groups.setdefault((code, key), []).append((i, value, when))
    out = set()
    for (code, key), members in groups.items():
        if order == "arrival":
            i, value, _ = max(members, key=lambda m: m[0])
        else:
            i, value, _ = max(members, key=lambda m: (m[2] is not None, m[2] or dt.datetime.min, m[0]))
        out.add((code, key, i, value))
    return out


def test_rollups_match_brute_force_and_ignore_partitioning(spark):
    rows = random_ticks(1)
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    shuffled = ticks.repartition(7)
    assert {tuple(r) for r in one_minute_bars(shuffled).collect()} == brute_bars(rows)
    for width in (1, 5, 15, 60):
        assert {tuple(r) for r in bars(shuffled, width).collect()} == brute_bars(rows, width)
    assert {tuple(r) for r in bars(shuffled, 5, "event_time").collect()} == brute_bars(rows, 5, "event_time")


def test_cascade_equals_direct_rollup(spark):
    ticks = spark.createDataFrame(random_ticks(2), TICK_SCHEMA)
    assert bag(five_minute_bars(one_minute_bars(ticks))) == bag(five_minute_bars(ticks))


def test_dedup_and_superseded_partition_the_input(spark):
    ticks = spark.createDataFrame(random_ticks(3), TICK_SCHEMA)
    kept = dedup_keep_latest(ticks)
    gone = superseded_rows(ticks)
    assert bag(kept.unionByName(gone)) == bag(ticks)
    assert kept.join(gone, "id").count() == 0
    assert bag(dedup_keep_latest(kept)) == bag(kept)
    winners = latest_ids(ticks).select(F.col("latest_id").alias("id"))
    assert bag(rows_at_ids(ticks, winners)) == bag(kept)


def test_dedup_collapses_identical_copies_and_keeps_null_values(spark):
    rows = [
        (5, "AAA", None, dt.datetime(2027, 1, 4, 9, 0)),
        (5, "AAA", None, dt.datetime(2027, 1, 4, 9, 0)),
        (3, "AAA", 10.0, dt.datetime(2027, 1, 4, 9, 0)),
        (7, "AAA", 1.0, None),
        (6, "AAA", 2.0, None),
    ]
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    assert sorted(dedup_keep_latest(df).collect(), key=lambda r: r["id"]) == [
        (5, "AAA", None, dt.datetime(2027, 1, 4, 9, 0)),
        (7, "AAA", 1.0, None),
    ]
    assert sorted(r["id"] for r in superseded_rows(df).collect()) == [3, 6]


def test_number_rows_matches_a_sort(spark):
    rows = random_ticks(4, n=600)
    # many ties on datetime across codes, NULL datetimes, several partitions
    bars_df = five_minute_bars(spark.createDataFrame(rows, TICK_SCHEMA).repartition(5))
    numbered = number_rows(bars_df, bar_order()).collect()
    plain = sorted(
        (tuple(r) for r in bars_df.collect()),
        key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]),
    )
    assert [r["position"] for r in numbered] == list(range(1, len(plain) + 1))
    assert [tuple(r)[1:] for r in numbered] == plain


def brute_price(text):
    """Plain-Python price rule: drop commas, trim spaces, accept a plain decimal."""
    if text is None:
        return None
    cleaned = text.replace(",", "").strip(" ")
    body = cleaned[1:] if cleaned[:1] in "+-" and cleaned else cleaned
    whole, dot, fraction = body.partition(".")
    digits = "0123456789"
    if whole and all(c in digits for c in whole) and (not dot or (fraction and all(c in digits for c in fraction))):
        return float(cleaned)
    return None


def brute_quote_time(label, polled):
    """Plain-Python label completion: M/d at 15:30 in the poll year, or H:mm[:ss] on the poll date."""
    if label is None:
        return None
    digits = set("0123456789")
    if "/" in label:
        month, _, day = label.partition("/")
        if 1 <= len(month) <= 2 and 1 <= len(day) <= 2 and set(month + day) <= digits:
            try:
                return dt.datetime(polled.year, int(month), int(day), 15, 30)
            except ValueError:
                return None
        return None
    parts = label.split(":")
    if len(parts) not in (2, 3) or not all(set(p) <= digits and p for p in parts):
        return None
    hour, minute, second = parts[0], parts[1], parts[2] if len(parts) == 3 else "00"
    if not (1 <= len(hour) <= 2 and len(minute) == 2 and len(second) == 2):
        return None
    if int(hour) > 23 or int(minute) > 59 or int(second) > 59:
        return None
    return dt.datetime(polled.year, polled.month, polled.day, int(hour), int(minute), int(second))


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(st.sampled_from(list("0123459/:")), max_size=8),
            st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 12, 31)),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_resolve_quote_time_matches_brute_force(spark, cases):
    from tickbars.functions import resolve_quote_time

    df = spark.createDataFrame(cases, "label string, polled_at timestamp_ntz")
    got = [r[0] for r in df.select(resolve_quote_time(F.col("label"), F.col("polled_at"))).collect()]
    assert got == [brute_quote_time(label, polled) for label, polled in cases]


def test_order_bars_puts_null_times_last_and_breaks_ties_by_code(spark):
    from tickbars.operators import order_bars

    t = dt.datetime(2027, 1, 4, 9, 0)
    rows = [("BBB", None, 1, 1.0), ("BBB", t, 2, 1.0), ("AAA", t, 3, 1.0), ("Z", t - dt.timedelta(minutes=5), 4, 1.0)]
    df = spark.createDataFrame(rows, "code string, datetime timestamp_ntz, id long, value double").repartition(3)
    assert [r["id"] for r in order_bars(df).collect()] == [4, 3, 2, 1]


def test_number_rows_of_nothing(spark):
    empty = spark.createDataFrame([], TICK_SCHEMA)
    numbered = number_rows(five_minute_bars(empty), bar_order())
    assert numbered.columns[0] == "position" and numbered.count() == 0
