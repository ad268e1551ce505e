"""Pure-Python reference implementation of the sessionization rules, favouring clarity over speed."""

from collections import defaultdict
from datetime import date, timedelta

MINUTE_MS = 60_000
DAY_MS = 86_400_000
SESSION_GAP_MS = 5 * MINUTE_MS
USER_EVENTS = ("a", "b", "c")
EPOCH = date(1970, 1, 1)


def epoch_ms_to_date(timestamp):
    return EPOCH + timedelta(days=timestamp // DAY_MS)


def start_of_day_ms(day):
    return (day - EPOCH).days * DAY_MS


def filter_complete_rows(rows):
    """Return the rows whose four log fields are all non-null."""
    return [row for row in rows if None not in row[:4]]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0], row[3]].append(row)
    return groups


def trace_session_assignment(
    raw, history=(), gap=SESSION_GAP_MS, user_events=USER_EVENTS, strict_clock=False
):
    """Return each new row's log fields, session ID, anchor timestamp, anchor-is-history flag and assignment reason."""

    def get_sort_key(row):
        _, timestamp, event, _, stored_id = row
        if stored_id is not None:
            return timestamp, 0, stored_id != "n/a", stored_id.encode()
        return timestamp, 1, event not in user_events, event.encode()

    assignments = []
    for rows in group_by_key(
        filter_complete_rows([*((*row[:4], None) for row in raw), *history])
    ).values():
        anchor_ms = anchor_id = anchor_is_history = latest_id = None
        for device, timestamp, event, product, stored_id in sorted(
            rows, key=get_sort_key
        ):
            is_user_event = event in user_events
            is_history = stored_id is not None
            session_id = stored_id
            if not is_history:
                if anchor_ms is None:
                    reason = "no_anchor"
                elif anchor_id == "n/a":
                    reason = "anchor_outside"
                else:
                    reason = (
                        "gap_exceeded" if timestamp - anchor_ms > gap else "continued"
                    )
                new_id = f"{device}#{product}#{timestamp}" if is_user_event else "n/a"
                session_id = latest_id if reason == "continued" else new_id
                assignments.append(
                    (
                        device,
                        timestamp,
                        event,
                        product,
                        session_id,
                        anchor_ms,
                        anchor_is_history,
                        reason,
                    )
                )
            if is_history or is_user_event:
                latest_id = session_id
                if is_user_event or session_id == "n/a" or not strict_clock:
                    anchor_ms = timestamp
                    anchor_id = session_id
                    anchor_is_history = is_history
    return assignments


def enrich(raw, history=(), **rules):
    """Return each new row's four log fields and assigned session ID."""
    return [row[:5] for row in trace_session_assignment(raw, history, **rules)]


def simulate_daily_run(raw, stored_rows, run_date, lookback_days=6):
    """Return the rows one daily run appends, given the full contents of the store."""
    return enrich(
        raw,
        [
            row
            for row in stored_rows
            if 1 <= (run_date - epoch_ms_to_date(row[1])).days <= lookback_days
        ],
    )


def replay_daily_runs(raw, stored_rows=()):
    """Simulate one run per arrival date and return the appended rows, each prefixed with its run date."""
    stored_rows, appended_rows = list(stored_rows), []
    for run_date in sorted({row[4] for row in raw}):
        output_rows = simulate_daily_run(
            [row for row in raw if row[4] == run_date], stored_rows, run_date
        )
        stored_rows += output_rows
        appended_rows += [(run_date, *row) for row in output_rows]
    return appended_rows


def sessions(raw):
    """Return the rows of each session, keyed by device, product and session ID."""
    rows_by_session = defaultdict(list)
    for row in enrich(raw):
        if row[4] != "n/a":
            rows_by_session[row[0], row[3], row[4]].append(row)
    return rows_by_session


def pauses(raw):
    """Return the gaps between each device's consecutive distinct user event timestamps, grouped by product."""
    gaps_by_product = defaultdict(list)
    for (_, product), rows in group_by_key(filter_complete_rows(raw)).items():
        timestamps = sorted({row[1] for row in rows if row[2] in USER_EVENTS})
        for earlier, later in zip(timestamps, timestamps[1:], strict=False):
            gaps_by_product[product].append(later - earlier)
    return gaps_by_product
