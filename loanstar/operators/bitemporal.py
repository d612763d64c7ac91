"""A loan history along two times: when it held, and when it was known.

Every upload of a snapshot that changes a value starts a new version of its
row.  Besides, a row's end changes when the snapshot after it arrives, is
restated or drops out.  Both cut the time in which a row was known into spans.

Per loan, one pass over the versions in the order of their uploads keeps the
rows known so far sorted by period.  A version touches its own row and the row
before it, so a loan takes time in proportion to its versions, and no two of its
rows are ever joined.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.operators.history import (
    HISTORY_COLUMNS,
    IBRD_EXCLUDED_TYPES,
    IBRD_RENAMES,
    IDA_EXCLUDED_TYPES,
    IDA_RENAMES,
    OPEN_END,
    conform,
)
from loanstar.operators.staging import LOAN_WINNER_ORDER, keep_latest


def _row_key():
    """A snapshot's key; those of loans without a number are told apart by their lender."""
    return F.concat_ws(":", "loan_snapshot_id", "source_system")


def snapshot_versions(candidates: dict[str, DataFrame]) -> DataFrame:
    """The conformed versions of every loan snapshot: one for each upload date that changed its values.

    candidates: the typed loan records of all documents, by feed.  Records
    without an upload date take no part: nothing shows when they were known.
    """
    feeds = {"ibrd": (IBRD_RENAMES, "IBRD", IBRD_EXCLUDED_TYPES), "ida": (IDA_RENAMES, "IDA", IDA_EXCLUDED_TYPES)}
    parts = []
    for feed, (renames, name, excluded) in feeds.items():
        dated = candidates[feed].where(F.col("uploaded_at").isNotNull())
        daily = keep_latest(dated, ["loan_snapshot_id", "uploaded_at"], LOAN_WINNER_ORDER)
        is_loan = F.col("loan_type").isNotNull() & ~F.col("loan_type").isin(*excluded)
        parts.append(conform(daily, renames, name, keep=("uploaded_at",)).withColumn("is_loan", is_loan))
    versions = parts[0].unionByName(parts[1]).withColumn("row_key", _row_key())
    values = F.struct(*(c for c in versions.columns if c != "uploaded_at"))
    before = F.lag(values).over(Window.partitionBy("row_key").orderBy("uploaded_at"))
    return versions.withColumn("_same", values.eqNullSafe(before)).where("not _same").drop("_same")


class _Loan:
    """The rows of one loan that are known on a day, in the order of the history, and the spans that are open."""

    def __init__(self):
        self.order: list[tuple] = []
        self.rows: dict[str, tuple] = {}  # id -> (place in the order, version, end)
        self.open: dict[str, tuple] = {}  # id -> (version, end of the next row, known since)

    def apply(self, day: int, events: list[dict]) -> Iterator[tuple]:
        """Take up the versions uploaded on a day; yields the spans that end the day before."""
        touched = set()
        for event in events:
            key = event["row_key"]
            touched.add(key)
            if key in self.rows:
                place = self.rows.pop(key)[0]
                at = bisect_left(self.order, place)
                del self.order[at]
                touched.update(p[-1] for p in self.order[max(at - 1, 0) : at])
            if event["is_loan"]:
                end, snapshot = event["end"], event["snapshot"]
                place = (end is None, end or 0, snapshot is None, snapshot or 0, key)
                self.rows[key] = (place, event["version"], end)
                insort(self.order, place)
                at = bisect_left(self.order, place)
                touched.update(p[-1] for p in self.order[max(at - 1, 0) : at])
        for key in touched:
            now = None
            if key in self.rows:
                place, version, _ = self.rows[key]
                after = self.order[bisect_left(self.order, place) + 1 :][:1]
                now = (version, self.rows[after[0][-1]][2] if after else None)
            was = self.open.get(key)
            if was and was[:2] != now:
                yield (key, *self.open.pop(key), day - 1)
            if now and (not was or was[:2] != now):
                self.open[key] = (*now, day)

    def close(self) -> Iterator[tuple]:
        for key, span in self.open.items():
            yield (key, *span, None)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of all loans of a partition that is sorted by loan and upload."""
    names = ["row_key", "version", "next_end", "known_from", "known_to"]
    schema = pa.schema([(n, pa.string() if n == names[0] else pa.int32()) for n in names])
    loan, current, day, events, found = _Loan(), None, None, [], []
    for batch in batches:
        for event in batch.to_pylist():
            if (event["loan_number"], event["version"]) != (current, day):
                if events:
                    found.extend(loan.apply(day, events))
                if event["loan_number"] != current:
                    found.extend(loan.close())
                    loan = _Loan()
                current, day, events = event["loan_number"], event["version"], []
            events.append(event)
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(names, span)) for span in found], schema)
            found = []
    if events:
        found = [*loan.apply(day, events), *loan.close()]
        yield pa.RecordBatch.from_pylist([dict(zip(names, span)) for span in found], schema)


def bitemporal_history(versions: DataFrame) -> DataFrame:
    """The loan history of every upload date at once: its rows with known_from and known_to.

    versions: snapshot_versions, stored, as it is read twice.  The rows that
    hold a date between known_from and known_to are the history of that date.
    """
    events = versions.select(
        "loan_number", F.unix_date("uploaded_at").alias("version"), "row_key", "is_loan",
        F.unix_date("end_of_period").alias("end"), F.unix_date("snapshot_date").alias("snapshot"),
    )
    ordered = events.repartition("loan_number").sortWithinPartitions("loan_number", "version")
    spans = ordered.mapInArrow(_spans, "row_key string, version int, next_end int, known_from int, known_to int")
    day = lambda c: F.date_from_unix_date(c)
    spans = spans.select("row_key", day("version").alias("uploaded_at"), day("next_end").alias("next_end"),
                         day("known_from").alias("known_from"), F.coalesce(day("known_to"), F.lit(OPEN_END)).alias("known_to"))
    rows = versions.join(spans, ["row_key", "uploaded_at"])
    rows = rows.withColumn("valid_from", F.col("end_of_period")).withColumn("is_current", F.col("next_end").isNull())
    return rows.withColumn("valid_to", F.coalesce(F.date_sub("next_end", 1), F.lit(OPEN_END))).select(*HISTORY_COLUMNS, "known_from", "known_to")
