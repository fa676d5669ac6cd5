"""Stored-tier maintenance: backfill, refresh (upsert), dedup, rebuild, purge.

All jobs work on a :class:`~tickbars.sources.store.TierStore`.  Upserts
replace only the date partitions they touch (dynamic partition overwrite,
swapped in at commit, so they may read the table they rewrite).  Dedup does
the same for the dates that hold duplicates, and retention only empties expired partitions, so a
write that fails leaves every kept row stored.

A stream appends its bars (:func:`append_bars`) in place of rewriting a day
for each micro-batch.  :func:`current_bars` reads a tier as if they were merged,
and :func:`compact` merges them.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.times import floor_time, timestamp_literal
from tickbars.operators.filters import cutoff
from tickbars.operators.ingest import flag_price_outliers, quote_outcomes, reject_rows, second_reading, split_rejects, tick_rows
from tickbars.operators.rollups import (
    dedup_keep_latest,
    five_minute_bars,
    merge_keep_latest,
    one_minute_bars,
)
from tickbars.session import broadcast_if_small, fits, materialize
from tickbars.sources.store import BROADCAST_IDS, PARTITION, TIERS, TierStore, off_dates, on_dates

log = logging.getLogger(__name__)

BAR_TIERS = ("minute_bars", "five_minute_bars")


def bar_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bars of ``after`` that ``before`` lacks (``added``) or has with another value (``revised``).

    Of several rows for a symbol and time the highest id counts.  NULL equals NULL and NaN equals NaN.
    """
    old = dedup_keep_latest(before.select("id", "code", "value", "datetime")).select(
        F.col("code").alias("old_code"), F.col("datetime").alias("old_datetime"), F.col("value").alias("old_value"), F.lit(True).alias("known")
    )
    new = dedup_keep_latest(after.select("id", "code", "value", "datetime"))
    same_bar = F.col("code").eqNullSafe(F.col("old_code")) & F.col("datetime").eqNullSafe(F.col("old_datetime"))
    change = F.when(F.col("known").isNull(), F.lit("added")).when(~F.col("value").eqNullSafe(F.col("old_value")), F.lit("revised"))
    return new.join(old, same_bar, "left").select("code", "datetime", change.alias("change"), "id", "value", "old_value").where("change IS NOT NULL")


def refresh_with_changes(store: TierStore, ticks: DataFrame) -> DataFrame:
    """Upsert ``ticks`` as :func:`refresh_bars` does; returns the bars that are new or have another price, by tier."""
    dates = tick_dates(ticks)
    before = {name: materialize(store.read_dates(name, dates)) for name in BAR_TIERS}
    refresh_bars(store, ticks, dates)
    minute, five = (
        bar_changes(before[name], store.read_dates(name, dates)).select(F.lit(name.removesuffix("_bars")).alias("tier"), "*") for name in BAR_TIERS
    )
    return minute.union(five)


def with_date(bars: DataFrame) -> DataFrame:
    """Add the partition column: the calendar date of ``datetime``."""
    return bars.withColumn("date", F.to_date("datetime"))


def tick_dates(ticks: DataFrame) -> list:
    """Distinct quote dates of a tick batch (bounded by the calendar, so collected)."""
    return [r[0] for r in ticks.select(F.to_date("datetime")).distinct().collect()]


def upsert_minute_tier(store: TierStore, ticks: DataFrame, dates: Sequence) -> None:
    """Merge the one-minute bars of ``ticks`` into the stored rows of ``dates``.

    The ticks go into the merge as they are: the merge keeps the highest id
    per ``(code, datetime)``, which is exactly the one-minute bar, so the
    ticks need no aggregate (and no shuffle) of their own.
    """
    fresh = with_date(ticks.select("id", "code", "value", "datetime"))
    stored = store.read_dates("minute_bars", dates)
    store.replace_dates("minute_bars", merge_keep_latest(stored, fresh))


def upsert_five_minute_tier(store: TierStore, dates: Sequence) -> None:
    """Merge the refreshed minute rows of ``dates``, by bucket, into the stored five-minute rows.

    As for the minute tier, the minute rows enter the merge labelled with
    their bucket start, and the merge's highest id per bucket is the
    five-minute bar.
    """
    minute = store.read_dates("minute_bars", dates)
    fresh = with_date(minute.select("id", "code", "value", floor_time(F.col("datetime"), 5).alias("datetime")))
    stored = store.read_dates("five_minute_bars", dates)
    store.replace_dates("five_minute_bars", merge_keep_latest(stored, fresh))


def refresh_bars(store: TierStore, ticks: DataFrame, dates: Sequence | None = None) -> list:
    """Upsert a batch of ticks into both bar tiers; returns the touched dates.

    For the dates ``D`` of the ticks: the one-minute tier on ``D`` becomes the
    highest-id row per ``(code, datetime)`` of its stored rows plus the new
    bars; then the five-minute tier on ``D`` becomes the highest-id row per
    ``(code, bucket)`` of its stored rows plus the rollup of the refreshed
    one-minute rows.  On an id tie the freshly computed bar wins.  Only
    partitions in ``D`` are rewritten, bars whose ticks are gone remain, and
    repeating a refresh changes nothing.  Cost grows with the touched dates,
    not with history.  ``ticks`` is read twice (its dates, then its bars);
    persist or checkpoint an expensive input.  Callers that already know the
    quote dates of ``ticks`` pass ``dates``.
    """
    ticks = ticks.select("id", "code", "value", "datetime")
    dates = tick_dates(ticks) if dates is None else list(dates)
    if not dates:
        return dates
    upsert_minute_tier(store, ticks, dates)
    upsert_five_minute_tier(store, dates)
    return dates


def append_bars(store: TierStore, ticks: DataFrame, batch: int) -> None:
    """Append the one-minute bars of a batch of ticks, to be merged later.

    What is written follows the batch, not the days it touches.  ``batch`` must
    rise from call to call: where two bars carry the same id, the later batch
    wins.  Appending a batch twice changes no result.
    """
    store.append("arrivals", with_date(one_minute_bars(ticks)).withColumn("batch", F.lit(batch).cast("long")))


def merged_tiers(store: TierStore, arrivals: DataFrame, dates: Sequence) -> dict[str, DataFrame]:
    """Both bar tiers on ``dates`` with the appended bars merged in, as :func:`refresh_bars` would store them."""
    # One rank for id and batch; ids have at most 19 digits, and stored bars come before any batch.
    ranked = store.read_dates("minute_bars", dates).withColumn("batch", F.lit(-1).cast("long")).unionByName(arrivals)
    rank = F.col("id").cast("decimal(20,0)") * F.expr("1000000000000000BD") + F.col("batch")
    minute = ranked.groupBy("code", "datetime").agg(
        *[F.max_by(c, rank).alias(c) for c in ("id", "value", "date")]
    ).select("id", "code", "value", "datetime", "date")
    bucketed = with_date(minute.select("id", "code", "value", floor_time(F.col("datetime"), 5).alias("datetime")))
    return {"minute_bars": minute, "five_minute_bars": merge_keep_latest(store.read_dates("five_minute_bars", dates), bucketed)}


def current_bars(store: TierStore, name: str) -> DataFrame:
    """A bar tier with all appended bars merged in; only the dates that have some are merged."""
    arrivals = store.read("arrivals")
    if not (dates := tick_dates(arrivals)):
        return store.read(name)
    return store.read(name).where(off_dates("date", dates)).unionByName(merged_tiers(store, arrivals, dates)[name])


def compact(store: TierStore, tiers: Sequence[str] = BAR_TIERS) -> list:
    """Merge the appended bars into the stored tiers; returns the rewritten dates.

    The appended bars go only after both tiers hold them, and merging them
    again changes nothing, so a run that fails half way is simply repeated.
    """
    arrivals = store.read("arrivals")
    dates = tick_dates(arrivals)
    if dates:
        for name in tiers:  # the five-minute bars are the same, whether the minute rows are merged already or not
            store.replace_dates(name, merged_tiers(store, arrivals, dates)[name])
        store.replace_all("arrivals", store.spark.createDataFrame([], arrivals.schema))
    return dates


def append_ticks(store: TierStore, ticks: DataFrame) -> None:
    """Append ticks not stored yet (by id); nothing stored is removed or merged.

    The new ticks are checkpointed first: the append reads them more than
    once, and they may come from an expensive plan such as page extraction.
    """
    rows = materialize(with_date(ticks.select("id", "code", "value", "datetime")))
    store.append_new("ticks", rows)


def ingest(store: TierStore, pages: DataFrame, **rules) -> DataFrame:
    """Append the ticks and rejects of a batch of pages; returns the outcomes.

    Pages already ingested (same id) are skipped, so re-running a batch is
    harmless.
    """
    outcomes = materialize(quote_outcomes(pages, **rules))
    ticks, rejects = split_rejects(outcomes)
    store.append_new("ticks", ticks)
    store.append_new("rejects", rejects)
    return outcomes


def fill_gaps(store: TierStore, pages: DataFrame, sessions: DataFrame, **rules) -> DataFrame:
    """Append a tick for each session minute that the stored ticks lack; returns the added ticks.

    Pages polled at any second serve, not only those at the minute edge.  Of
    several for a code and minute the highest id counts.  Stored ticks stay as
    they are, and filling again adds nothing.
    """
    minute = floor_time(F.col("datetime"), 1)
    read = tick_rows(quote_outcomes(pages, seconds=range(60), **rules)).withColumn("minute", minute)
    inside = (F.to_date("minute") == F.to_date("opens")) & F.col("minute").between(F.col("opens"), F.col("closes"))
    stored = store.read("ticks")
    lacking = (
        read.join(broadcast_if_small(sessions.select("opens", "closes").distinct()), inside, "left_semi")
        .join(stored.select("code", minute.alias("minute")).distinct(), ["code", "minute"], "left_anti")
        .join(stored.select("id"), "id", "left_anti")
    )
    newest = lacking.groupBy("code", "minute").agg(*[F.max_by(c, "id").alias(c) for c in ("id", "value", "datetime", "date")])
    added = materialize(newest.select("id", "code", "value", "datetime", "date"))
    store.append("ticks", added)
    return added


def stale_rows(store: TierStore, name: str, fresh: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored rows with one of ``ids`` that equal no row of ``fresh``: id and partition date.

    Ids rise with arrival, so the range of the ids lets Parquet statistics skip
    the files of other pages.
    """
    columns = store.read(name).columns
    lo, hi = ids.agg(F.min("id"), F.max("id")).first()
    stored = store.read(name).where(F.col("id").between(lo, hi)).join(ids, "id", "left_semi")
    new = fresh.select([F.col(c).alias(f"new_{c}") for c in columns])
    same = F.col("id") == F.col("new_id")
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"new_{c}"))
    return materialize(stored.join(new, same, "left_anti").select("id", F.col(PARTITION[name]).alias("date")))


def replace_rows(store: TierStore, name: str, fresh: DataFrame, stale: DataFrame) -> None:
    """Add the rows of ``fresh`` that are not stored, and take out the ``stale`` ones (id and partition date).

    Rows for other dates are stored first, so that a run that fails half way
    has lost nothing and the next one finds the stale rows again.
    """
    dates = [r[0] for r in stale.select("date").distinct().collect()]  # bounded by the calendar
    part = PARTITION[name]
    store.append_new(name, fresh.where(off_dates(part, dates)))
    if dates:
        kept = store.read_dates(name, dates).join(stale, "id", "left_anti")
        added = fresh.where(on_dates(part, dates)).join(kept.select("id"), "id", "left_anti")
        store.set_dates(name, materialize(kept.unionByName(added.select(kept.columns))), dates)


def revise_bars(store: TierStore, ticks: DataFrame, stale: DataFrame) -> None:
    """Upsert ``ticks`` into both bar tiers and take out the bars that came from ``stale`` ticks (id, date).

    A bar carries the id of its tick.  Where one goes, the last of the other
    stored ticks takes its place.
    """
    old_dates = [r[0] for r in stale.select("date").distinct().collect()]
    others = store.read_dates("ticks", old_dates).join(stale, "id", "left_anti")
    ticks = materialize(others.unionByName(ticks.select(others.columns)))
    dates = list({*old_dates, *tick_dates(ticks)})
    kept = lambda name: store.read_dates(name, dates).join(stale, "id", "left_anti").select("id", "code", "value", "datetime", "date")
    minute = materialize(merge_keep_latest(kept("minute_bars"), ticks))
    bucketed = with_date(minute.select("id", "code", "value", floor_time(F.col("datetime"), 5).alias("datetime")))
    five = materialize(merge_keep_latest(kept("five_minute_bars"), bucketed))
    store.set_dates("minute_bars", minute, dates)
    store.set_dates("five_minute_bars", five, dates)


def backfill(store: TierStore, pages: DataFrame, **rules) -> DataFrame:
    """Backfill ticks, rejects and both bar tiers from a page archive in one job.

    The outcomes are computed once (one pass over the pages) and merged into
    what the store holds, so the archive may be any part of the history.  They
    replace what the same pages gave before: after a run with other rules,
    such as another closing time, ticks, rejects and the bars made from those
    ticks are as the new rules have them, on whatever date they were stored.
    Running it again with the same rules changes nothing.  Returns the outcomes.
    """
    outcomes = materialize(quote_outcomes(pages, **rules))
    ticks, rejects = split_rejects(outcomes)
    if store.exists("ticks") or store.exists("rejects"):
        compact(store)
        ids = materialize(pages.select("id").distinct())
        if not ids.isEmpty():
            stale = {name: stale_rows(store, name, fresh, ids) for name, fresh in (("ticks", ticks), ("rejects", rejects))}
            # Bars first: until their ticks are replaced, a repeated run still finds what is stale.
            if stale["ticks"].isEmpty():
                refresh_bars(store, ticks)
            else:
                revise_bars(store, ticks, stale["ticks"])
            replace_rows(store, "ticks", ticks, stale["ticks"])
            replace_rows(store, "rejects", rejects, stale["rejects"])
        return outcomes
    store.append_new("ticks", ticks)
    store.append_new("rejects", rejects)
    refresh_bars(store, ticks)
    return outcomes


def ingest_checked(store: TierStore, pages: DataFrame, factor: float = 2.0, **rules) -> DataFrame:
    """Append the ticks of a batch of pages, those with an outlying price to the quarantine table.

    Returns the ticks as :func:`flag_price_outliers` marks them.  Ticks stored
    already (same id) are skipped in either table.
    """
    ticks = materialize(tick_rows(quote_outcomes(pages, **rules)))
    flagged = materialize(flag_price_outliers(ticks, factor))
    store.append_new("ticks", flagged.where(~F.col("quarantined")))
    store.append_new("quarantine", flagged.where("quarantined"))
    return flagged


def recover_rejects(store: TierStore, pages: DataFrame, **markers) -> DataFrame:
    """Read the rejected pages again by the markers of another layout, and store the ticks that this gives.

    ``pages`` is the archive they came from.  Returns an outcome for each
    reject, with ``first_reason``, why it was rejected.  Ticks are stored before
    their rejects go, and a tick stored already is not added again.
    """
    rejects = materialize(store.read("rejects").select("id", F.col("reason").alias("first_reason"), F.col("poll_date").alias("date")))
    ids = rejects.select("id")
    if fits(ids, BROADCAST_IDS):  # else all pages are read again, which is still less than to shuffle their bodies
        pages = pages.join(F.broadcast(ids), "id", "left_semi")
    outcomes = materialize(second_reading(pages, **markers).join(rejects, "id"))
    store.append_new("ticks", tick_rows(outcomes))
    recovered = outcomes.where("reason IS NULL").select("id", "date")
    replace_rows(store, "rejects", reject_rows(outcomes).limit(0), recovered)
    return outcomes.drop("date")


def years_back(time: Column, now: Column) -> Column:
    """``time`` less the fewest whole years that put it at or before ``now``; 29 February may become the 28th."""
    years = F.year(time) - F.year(now)
    same_year = time - F.make_ym_interval(years)
    return F.when(same_year <= now, same_year).otherwise(time - F.make_ym_interval(years + 1))


def repair_misdated(store: TierStore, now: dt.datetime) -> None:
    """Move rows dated after ``now`` back by whole years, in every tier.

    Ticks all stay.  On bar dates that receive rows only the highest-id row
    per ``(code, datetime)`` stays.  The moved rows are stored before the
    misdated ones go, and storing them twice changes nothing, so a repair that
    fails half way is simply run again.  Only the dates concerned are rewritten.
    """
    compact(store)
    limit = timestamp_literal(now)
    late = F.coalesce(F.col("datetime") > limit, F.lit(False))
    for name in TIERS:
        misdated = store.read(name).where(late)
        sources = [r[0] for r in misdated.select("date").distinct().collect()]  # bounded by the calendar
        if not sources:
            continue
        moved = materialize(with_date(misdated.withColumn("datetime", years_back(F.col("datetime"), limit))))
        if name == "ticks":
            store.append_new(name, moved)
        else:
            stored = store.read_dates(name, tick_dates(moved))
            store.replace_dates(name, dedup_keep_latest(stored.unionByName(moved)))
        store.set_dates(name, store.read_dates(name, sources).where(~late), sources)


def rebuild_from_ticks(store: TierStore, ticks: DataFrame) -> None:
    """Overwrite both bar tiers with fresh rollups of ``ticks``; nothing old survives."""
    if store.exists("arrivals"):
        store.replace_all("arrivals", store.spark.createDataFrame([], store.read("arrivals").schema))
    store.replace_all("minute_bars", with_date(one_minute_bars(ticks)))
    store.replace_all("five_minute_bars", with_date(five_minute_bars(ticks)))


def dedup_tier(store: TierStore, name: str) -> None:
    """Leave only the highest-id row per ``(code, datetime)`` in a bar tier.

    Only the dates that hold duplicates are rewritten.
    """
    repeated = store.read(name).groupBy("date", "code", "datetime").count().where("count > 1")
    if dates := [r[0] for r in repeated.select("date").distinct().collect()]:  # bounded by the calendar
        store.replace_dates(name, dedup_keep_latest(store.read_dates(name, dates)))


def replay_by_date(store: TierStore, ticks: DataFrame) -> list:
    """Refresh the tiers one quote date at a time, in ascending date order.

    Each round passes only that date's ticks (a range predicate on
    ``datetime`` that reaches the scan, plus the ``date`` partition when the
    input has one) and rewrites only that date's partitions.  The result
    equals one refresh with all ticks.
    """
    dates = tick_dates(ticks)
    rounds = sorted(d for d in dates if d is not None)
    for day in rounds:
        start = cutoff(day)
        end = cutoff(day + dt.timedelta(days=1))
        todays = (F.col("datetime") >= start) & (F.col("datetime") < end)
        if "date" in ticks.columns:
            # tiers are laid out by the date of datetime: prune to that partition too
            todays = todays & (F.col("date") == F.lit(day))
        refresh_bars(store, ticks.where(todays), [day])
    if None in dates:
        refresh_bars(store, ticks.where(F.col("datetime").isNull()), [None])
        rounds.append(None)
    return rounds


def purge(store: TierStore, as_of: dt.date | str, tiers: Sequence[str] = TIERS) -> list[tuple]:
    """Apply retention to each tier in order; one status row per tier.

    Every row earlier than midnight of ``as_of`` is removed; midnight,
    future-dated rows and NULL times stay.  Ticks go first so that old bars
    cannot be rebuilt from old ticks afterwards.  Counts come from one pass
    over the ``datetime`` column.  Rows are laid out by the date of their time,
    so whole partitions expire, all in one job, and the others are not touched.  A tier that fails is
    reported as ``FAILED`` with NULL counts and the others are still purged.
    Purging again with the same ``as_of`` removes nothing.
    """
    status = []
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    old = F.coalesce(F.col("datetime") < cutoff(as_of), F.lit(False))
    for name in tiers:
        try:
            if name in BAR_TIERS:
                compact(store)
            counts = store.read(name).groupBy("date").agg(F.count_if(old), F.count_if(~old)).collect()  # a row for each date
            store.empty_dates(name, [date for date, *_ in counts if date is not None and date < as_of])
            status.append((name, sum(c[1] for c in counts), sum(c[2] for c in counts), "OK"))
        except Exception:  # one failing tier must not stop the others
            log.exception("retention failed for tier %s", name)
            status.append((name, None, None, "FAILED"))
    return status
