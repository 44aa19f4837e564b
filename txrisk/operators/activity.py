"""Per-transaction customer activity features: counts, amounts and distinct terminals over trailing windows.

Each trailing measure is the cumulative sum of window entries minus the cumulative sum of window exits,
so the cost is linear regardless of how many transactions fall in a window.

Window functions send all of a customer's rows to one task, and a pooled account can hold a large share
of the data. To handle this skew, one of three equivalent strategies is chosen by customer volume:

- Regular customers use one window partition each.
- Hot customers use one window partition per date, with the previous active date replicated for lookback.
- If a single date is too large for one task, entries and exits are expanded into a change log and summed
  across range partitions. This is several times more expensive, but scales to any number of tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    micros_since_origin,
)
from txrisk.functions.numbers import round_money
from txrisk.operators.exact_sums import summable_parts
from txrisk.operators.joins import Lookup
from txrisk.operators.running import (
    preceding_max,
    cumulative_sum,
    with_running_aggregates,
)
from txrisk.session import run_concurrently
from txrisk.sources.scratch import materialize

COUNT = "count"
AMOUNT = "amount"
TERMINALS = "terminals"
GAP = "gap"


@dataclass(frozen=True)
class Measure:
    """An aggregate over a customer's transactions and its window frame.

    If `width` (microseconds) is set, the frame is (t - width, t], including timestamp ties. Otherwise it
    covers the same date up to the current row in (time, tx_id) order; a gap uses the previous transaction
    on any date. `addend` is the SQL expression for one transaction's contribution to a count or amount.
    """

    kind: str
    width: int | None = None
    addend: str = "1L"


Measures = Mapping[str, Measure]

MEASURES = {
    "customer_amount_sum_today": Measure(AMOUNT, addend="tx_amount"),
    "customer_tx_count_today": Measure(COUNT),
    "customer_tx_count_5m": Measure(COUNT, 5 * MINUTE),
    "customer_tx_count_1h": Measure(COUNT, HOUR),
    "customer_amount_sum_5m": Measure(AMOUNT, 5 * MINUTE, "tx_amount"),
    "customer_amount_sum_1h": Measure(AMOUNT, HOUR, "tx_amount"),
    "customer_unique_terminals_5m": Measure(TERMINALS, 5 * MINUTE),
    "customer_unique_terminals_1h": Measure(TERMINALS, HOUR),
    "customer_unique_terminals_24h": Measure(TERMINALS, DAY),
    "seconds_since_previous": Measure(GAP),
}

# Skew thresholds: total rows above which a customer is hot, and rows per date above which it uses the change log.
BUSY_ROWS_SETTING = "spark.txrisk.busyCustomerRows"
DEFAULT_BUSY_ROWS = 20_000
CROWDED_DATE_SETTING = "spark.txrisk.crowdedDateRows"
DEFAULT_CROWDED_DATE = 250_000

_EVENT_TIME = "_at"
_DAY = "_day"
_GROUP = "_group"
_IS_QUERY_ROW = "_is_reading"


def with_activity_features(
    transactions: DataFrame, feature_names: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Add the requested `MEASURES` as columns and drop exact duplicate rows.

    Every row must have a customer, a timestamp and, if amounts are summed, a finite amount. The input is
    read several times, so pass a plain scan or a materialized DataFrame.
    """
    measures = {name: MEASURES[name] for name in feature_names}
    addends = sorted(
        {measure.addend for measure in _filter_by_kind(measures, AMOUNT).values()}
    )
    hot_customers, *parts = run_concurrently(
        transactions.sparkSession,
        [
            partial(_find_hot_customers, transactions),
            *[partial(summable_parts, transactions, name) for name in addends],
        ],
    )
    parts_by_addend = dict(zip(addends, parts, strict=True))
    terms_by_measure = {
        name: _expand_measure(name, measure, parts_by_addend)
        for name, measure in measures.items()
    }
    terms = reduce(operator.or_, terms_by_measure.values())

    event_time = micros_since_origin(F.col("tx_datetime"))
    timed = transactions.drop(*feature_names).withColumns(
        {_EVENT_TIME: event_time, _DAY: floor_to(event_time, DAY)}
    )
    features = {
        name: _combine_terms(measure, list(terms_by_measure[name]))
        for name, measure in measures.items()
    }
    return (
        _aggregate_with_skew_handling(timed, terms, hot_customers)
        .withColumns(features)
        .drop(_EVENT_TIME, _DAY, *terms)
    )


def _aggregate_with_skew_handling(
    timed: DataFrame, terms: Measures, hot_customers: Lookup
) -> DataFrame:
    if hot_customers.n_rows == 0:
        return _aggregate_with_windows(timed, terms, ["customer_id"])
    hot_dates = _find_hot_customer_dates(hot_customers.join(timed, "left_semi"))
    tagged_df = hot_dates.join(timed, "left")
    groups = F.explode_outer("groups").alias(_GROUP)
    replicated_df = tagged_df.filter("crowded IS NOT TRUE").select(
        *timed.columns, groups
    )
    is_original = F.coalesce(F.col(_GROUP) == F.col(_DAY), F.lit(True))
    windowed_df = (
        _aggregate_with_windows(replicated_df, terms, ["customer_id", _GROUP])
        .filter(is_original)
        .drop(_GROUP)
    )
    if hot_dates.rows.filter("crowded").isEmpty():
        return windowed_df
    oversized_df = materialize(
        tagged_df.filter("crowded").select(timed.columns).distinct()
    )
    return windowed_df.unionByName(_aggregate_with_change_log(oversized_df, terms))


def _find_hot_customers(transactions: DataFrame) -> Lookup:
    threshold = int(
        transactions.sparkSession.conf.get(BUSY_ROWS_SETTING, str(DEFAULT_BUSY_ROWS))
    )
    counts = transactions.groupBy("customer_id").count()
    return Lookup(
        counts.filter(F.col("count") > threshold).select("customer_id"), ["customer_id"]
    )


def _find_hot_customer_dates(timed: DataFrame) -> Lookup:
    """Map each customer and date to its target `groups`, flagging customers with any oversized date as `crowded`."""
    threshold = int(
        timed.sparkSession.conf.get(CROWDED_DATE_SETTING, str(DEFAULT_CROWDED_DATE))
    )
    customer_window = Window.partitionBy("customer_id")
    groups = F.array_compact(
        F.array(_DAY, F.lead(_DAY).over(customer_window.orderBy(_DAY)))
    ).alias("groups")
    has_oversized_date = (F.max("count").over(customer_window) > threshold).alias(
        "crowded"
    )
    keys = ["customer_id", _DAY]
    return Lookup(
        timed.groupBy(*keys).count().select(*keys, groups, has_oversized_date), keys
    )


def _expand_measure(
    name: str, measure: Measure, parts_by_addend: Mapping[str, Sequence[str]]
) -> dict[str, Measure]:
    """Expand a measure into terms keyed by temporary column: one per summable part for amounts, otherwise one."""
    addends = parts_by_addend.get(measure.addend, [measure.addend])
    return {
        f"_{name}_{index}": replace(measure, addend=addend)
        for index, addend in enumerate(addends)
    }


def _combine_terms(measure: Measure, terms: Sequence[str]) -> Column:
    total = F.expr(" + ".join(terms))
    if measure.kind == GAP:
        return (F.col(_EVENT_TIME) - total) / SECOND
    return round_money(total) if measure.kind == AMOUNT else F.coalesce(total, F.lit(0))


def _aggregate_with_windows(
    timed: DataFrame, terms: Measures, partition_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate and compute windowed terms in one shuffle, since every step's keys include `partition_cols`."""
    event_time = F.col(_EVENT_TIME)
    start = Window.unboundedPreceding
    customer_window = Window.partitionBy(*partition_cols)
    daily_window = (
        Window.partitionBy(*partition_cols, _DAY)
        .orderBy(_EVENT_TIME, "tx_id")
        .rowsBetween(start, 0)
    )
    terminal_window = Window.partitionBy(*partition_cols, "terminal_id").orderBy(
        _EVENT_TIME
    )

    def build_window_expr(term: Measure) -> Column:
        if term.kind == GAP:
            return F.lag(event_time).over(
                customer_window.orderBy(_DAY, _EVENT_TIME, "tx_id")
            )
        if term.width is None:
            return F.sum(_entry_delta(term)).over(daily_window)
        entry_sum = F.sum(_entry_delta(term)).over(
            customer_window.orderBy(_EVENT_TIME).rangeBetween(start, 0)
        )
        exit_sum = F.sum(_exit_delta(term)).over(
            customer_window.orderBy(_EVENT_TIME).rangeBetween(start, -term.width)
        )
        return entry_sum - F.coalesce(exit_sum, F.lit(0))

    visit_gaps = {
        "_pause_before": event_time - F.lag(event_time).over(terminal_window),
        "_pause_after": F.lead(event_time).over(terminal_window) - event_time,
    }
    deduplicated_df = (
        timed.repartition(*partition_cols).distinct().withColumns(visit_gaps)
    )
    return deduplicated_df.withColumns(
        {name: build_window_expr(term) for name, term in terms.items()}
    ).drop(*visit_gaps)


def _aggregate_with_change_log(timed: DataFrame, terms: Measures) -> DataFrame:
    """Compute running aggregates over a change log, ordering transactions after deltas with the same timestamp."""
    additive_terms = _filter_by_kind(terms, COUNT, AMOUNT)
    gap_terms = _filter_by_kind(terms, GAP)
    daily_terms = {
        name: term for name, term in additive_terms.items() if term.width is None
    }
    trailing_terms = {
        name: term for name, term in additive_terms.items() if term.width is not None
    }
    row_values = {
        name: _entry_delta(term) for name, term in daily_terms.items()
    } | dict.fromkeys(gap_terms, F.col(_EVENT_TIME))
    change_log = timed.withColumns({_IS_QUERY_ROW: F.lit(True), **row_values})
    for build_deltas, selected_terms in (
        (_daily_reset_deltas, daily_terms),
        (_sliding_window_deltas, trailing_terms),
        (_distinct_terminal_deltas, _filter_by_kind(terms, TERMINALS)),
    ):
        if selected_terms:
            deltas = build_deltas(timed, selected_terms).withColumn(
                _IS_QUERY_ROW, F.lit(False)
            )
            change_log = change_log.unionByName(deltas, allowMissingColumns=True)
    aggregates = {
        name: preceding_max(name) if name in gap_terms else cumulative_sum(name)
        for name in terms
    }
    aggregated_df = with_running_aggregates(
        change_log, ["customer_id"], [_EVENT_TIME, _IS_QUERY_ROW, "tx_id"], **aggregates
    )
    return aggregated_df.filter(_IS_QUERY_ROW).drop(_IS_QUERY_ROW)


def _daily_reset_deltas(timed: DataFrame, terms: Measures) -> DataFrame:
    """Emit deltas that reset each day's totals at the following midnight."""
    by_day = timed.groupBy(
        "customer_id", (floor_to(F.col(_EVENT_TIME), DAY) + DAY).alias(_EVENT_TIME)
    )
    return by_day.agg(
        *[(-F.sum(_exit_delta(term))).alias(name) for name, term in terms.items()]
    )


def _sliding_window_deltas(timed: DataFrame, terms: Measures) -> DataFrame:
    """Emit an entry delta at each transaction's event time and an exit delta after each window width."""
    return timed.select(
        "customer_id",
        "tx_id",
        F.inline(_build_delta_array(terms, _EVENT_TIME, _EVENT_TIME)),
    )


def _distinct_terminal_deltas(timed: DataFrame, terms: Measures) -> DataFrame:
    """Emit deltas for when a terminal enters and exits each distinct count.

    A terminal cannot expire between visits within a time bucket of the smallest window width. Keeping only
    each bucket's first and last visit time limits the data to one row per customer, terminal and bucket.
    """
    time_bucket = floor_to(
        F.col(_EVENT_TIME), min(term.width for term in terms.values())
    )
    terminal_window = Window.partitionBy("customer_id", "terminal_id").orderBy("first")
    visit_gaps = {
        "_pause_before": F.col("first") - F.lag("last").over(terminal_window),
        "_pause_after": F.lead("first").over(terminal_window) - F.col("last"),
    }
    visit_intervals = (
        timed.filter(F.col("terminal_id").isNotNull())
        .groupBy("customer_id", "terminal_id", time_bucket)
        .agg(F.min(_EVENT_TIME).alias("first"), F.max(_EVENT_TIME).alias("last"))
        .withColumns(visit_gaps)
    )
    deltas = visit_intervals.select(
        "customer_id", F.inline(_build_delta_array(terms, "first", "last"))
    )
    return deltas.filter(" OR ".join(f"{name} <> 0" for name in terms))


def _build_delta_array(terms: Measures, start_col: str, end_col: str) -> Column:
    """Build an array of change log rows: an entry at `start_col` and, per width, an exit at `end_col` + width."""
    rows = [
        F.struct(
            F.col(start_col).alias(_EVENT_TIME),
            *[_entry_delta(term).alias(name) for name, term in terms.items()],
        )
    ]
    for width in sorted({term.width for term in terms.values()}):
        exit_deltas = [
            F.when(F.lit(term.width == width), -_exit_delta(term)).alias(name)
            for name, term in terms.items()
        ]
        rows.append(F.struct((F.col(end_col) + width).alias(_EVENT_TIME), *exit_deltas))
    return F.array(*rows)


def _entry_delta(term: Measure) -> Column:
    return (
        _session_boundary_delta("_pause_before", term.width)
        if term.kind == TERMINALS
        else F.expr(term.addend)
    )


def _exit_delta(term: Measure) -> Column:
    return (
        _session_boundary_delta("_pause_after", term.width)
        if term.kind == TERMINALS
        else F.expr(term.addend)
    )


def _session_boundary_delta(gap_col: str, width: int) -> Column:
    """Return 1 at a terminal's session boundary, else 0. A session ends once `width` elapses without a visit."""
    return F.expr(f"if(terminal_id IS NULL OR {gap_col} < {width}, 0, 1)")


def _filter_by_kind(measures: Measures, *kinds: str) -> dict[str, Measure]:
    return {
        name: measure for name, measure in measures.items() if measure.kind in kinds
    }
