"""DuckDB reference queries for the ``reconciliation`` jobs with exact results."""

from tallyweir.queries.shared_sql import (
    CHECKED_CTE,
    ENTRIES_CTE,
    DEDUP_KEY,
    LABELLED_CTE,
    SPANS_CTE,
)

_IMPORT_KEYS_CTE = (
    f"{CHECKED_CTE}, held as (select distinct import_id, {DEDUP_KEY} from importable)"
)

IMPORT_SUMMARY = f"""
with {LABELLED_CTE}
select import_id, count(*) filter (reason is null) as valid_rows, count(reason) as invalid_rows,
    count(*) filter (l.status = 'new') as new_rows, count(*) filter (l.status = 'duplicate') as duplicate_rows,
    (select count(*) from ledger_entries e where e.import_id = l.import_id) as created,
    min(date) filter (reason is null) as first_date, max(date) filter (reason is null) as last_date,
    case when valid_rows = 0 then 'failed' when new_rows = 0 then 'complete' else 'pending' end as status
from labelled l group by import_id
"""

LATEST_IMPORT_ROWS = """
select distinct import_id, row_idx, account_id, date, amount, name from import_rows
qualify import_id = first(import_id) over (partition by account_id order by received_at desc, import_id desc)
"""

LEDGER_WINDOW_FETCH = f"""
with {ENTRIES_CTE}, {CHECKED_CTE}, {SPANS_CTE}
select id, account_id, date, name, cents, count(*) as imports, min(spans.import_id) as first_import_id
from entries join spans using (account_id)
where date between first_date and last_date
group by all
"""

COVERAGE_GAPS = f"""
with {CHECKED_CTE}, {SPANS_CTE}, covered as (
    select distinct account_id, unnest(generate_series(first_date, last_date, interval 1 day))::date as day from spans
)
select account_id, lag(day) over (partition by account_id order by day) + 1 as gap_start, day - 1 as gap_end,
    (day - gap_start)::int as days
from covered qualify days >= 28
"""

IMPORT_OVERLAPS = f"""
with {_IMPORT_KEYS_CTE}, sized as (select *, count(*) over (partition by import_id) as size from held)
select a.import_id as import_a, b.import_id as import_b, count(*) as shared_keys, a.size as keys_a, b.size as keys_b,
    min(date) as first_date, max(date) as last_date
from sized a join sized b using ({DEDUP_KEY})
where a.import_id < b.import_id
group by all
"""

OVERLAPPING_IMPORT_GROUPS = f"""
with recursive {_IMPORT_KEYS_CTE}, links as (
    select distinct x.import_id as a, y.import_id as b from held x join held y using ({DEDUP_KEY})
), reached (import_id, other) as (
    select a, b from links union select import_id, b from reached join links on other = a
), members as (select import_id, min(other) as group_id from reached group by all), sizes as (
    select group_id, count(distinct import_id) as imports, count(distinct ({DEDUP_KEY})) as distinct_keys
    from members join held using (import_id) group by all
)
select import_id, group_id, imports, distinct_keys from members join sizes using (group_id)
"""

IMPORT_LEDGER_RECONCILIATION = f"""
with {ENTRIES_CTE}, {CHECKED_CTE}, {SPANS_CTE}, in_statements as (
    select {DEDUP_KEY}, max(n) as n from (select {DEDUP_KEY}, import_id, count(*) as n from importable group by all) group by all
), in_ledger as (
    select {DEDUP_KEY}, count(*) as n from entries e
    where cents != 0
        and exists (from spans s where s.account_id = e.account_id and e.date between first_date and last_date)
    group by all
)
select {DEDUP_KEY}, coalesce(s.n, 0) as stated, coalesce(l.n, 0) as booked,
    case when booked = 0 then 'missing' when stated = 0 then 'unbacked'
        when booked < stated then 'too_few' else 'too_many' end as status
from in_statements s full join in_ledger l using ({DEDUP_KEY})
where stated != booked
"""

SUPPRESSED_REFUNDS = f"""
with {ENTRIES_CTE}, {CHECKED_CTE}
select r.import_id, row_idx, signed_cents, min(id) as entry_id
from importable r join entries using ({DEDUP_KEY})
group by all
having bool_and(sign(coalesce(signed_amount_cents, 0)) = -sign(signed_cents))
"""

MISFILED_IMPORTS = f"""
with {ENTRIES_CTE}, {_IMPORT_KEYS_CTE}, owners as (
    select date, cents, name_key, min(account_id) as likely_account_id
    from entries group by all having count(distinct account_id) = 1
), sized as (select *, count(*) over (partition by import_id, account_id) as triples from held)
select import_id, account_id, likely_account_id, triples, count(*) as matches
from sized join owners using (date, cents, name_key)
where likely_account_id != account_id
group by all
having matches >= 2 and 2 * matches > triples
"""
