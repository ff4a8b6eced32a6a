"""The latest record at or before a time, by an equality join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_as_of(left: DataFrame, records: DataFrame, key: str, time: str, record_time: str, values: list[str]) -> DataFrame:
    """Adds to every row of ``left`` the record of its ``key`` with the latest ``record_time`` not after its ``time``.

    The record's time and ``values`` are added, NULL if there is none. If records
    share key and time, the one with the highest values, compared in the order
    given, counts. Rows of ``left`` are neither lost nor repeated.

    Every key's records are gathered into one sorted history, so both sides meet
    by equality and a frequent key of ``left`` is no range to search. A history
    has one entry per distinct time, so this is for records whose times are
    few, such as years.
    """
    found = F.struct(*values)
    per_time = records.where(F.col(key).isNotNull() & F.col(record_time).isNotNull()).groupBy(key, record_time).agg(F.max(found).alias("found"))
    histories = per_time.groupBy(F.col(key).alias("history_key")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(record_time).alias("at"), "found"))).alias("history")
    )
    joined = left.join(histories, left[key] == histories["history_key"], "left")
    until = F.filter("history", lambda record: record["at"] <= F.col(time))
    latest = F.get(until, F.size(until) - 1)
    named = [latest["at"].alias(record_time), *[latest["found"][name].alias(name) for name in values]]
    return joined.select(*[left[name] for name in left.columns], *named)
