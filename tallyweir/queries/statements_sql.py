"""DuckDB SQL equivalents of the queries in ``statements``."""

from tallyweir.queries.shared_sql import (
    RECORDS_CTE,
    RESOLVED_CTE,
    cents_to_amount_sql,
    name_key,
    trim_sql,
)

ACCOUNT_RESOLVE = f"with {RESOLVED_CTE} select * from resolved"

_TRIGRAMS_SQL = (
    "list_distinct([substr(key, place, 3) for place in range(1, length(key) - 1)])"
)

SUGGEST_ACCOUNTS = f"""
with typed as (
    select account_name, count(*) as files, {name_key("account_name")} as key
    from (select account_name from workbooks union all select account_name from statement_files
        union all select account_name from csv_files)
    anti join accounts on lower(name) = lower(account_name)
    where account_name is not null group by account_name
), near as (
    select account_name, id, name, position,
        len(list_intersect(own, grams)) / len(list_distinct(own || grams)) as similarity
    from (select *, {_TRIGRAMS_SQL} as own from typed)
    join (select *, {_TRIGRAMS_SQL} as grams from (select *, {name_key("name")} as key from accounts))
        on list_has_any(own, grams)
    where similarity >= 0.5
)
select account_name, files,
    coalesce(list(id order by similarity desc, position) filter (id is not null), [])[:5] as account_ids,
    coalesce(list(name order by similarity desc, position) filter (id is not null), [])[:5] as account_names
from typed left join near using (account_name) group by all
"""

RECONCILE_BANK_BALANCES = f"""
with {RECORDS_CTE}, {RESOLVED_CTE}, kept as (
    select *, arg_min(balance - signed_cents, row_idx) over file as opening, min(date) over file as first_date
    from records join resolved using (source_file)
    where date is not null and balance is not null and account_id is not null
    window file as (partition by source_file)
), days as (
    select source_file, date, account_id, opening, first_date, arg_max(balance, row_idx) as bank_cents
    from kept group by all
), compared as (
    select source_file, d.date, d.account_id, bank_cents,
        (opening + coalesce(sum(signed_amount_cents), 0))::bigint as ledger_cents,
        ledger_cents - bank_cents as difference_cents
    from days d left join ledger_entries e on e.account_id = d.account_id and e.date between first_date and d.date
    group by source_file, d.date, d.account_id, bank_cents, opening
)
select *, difference_cents - lag(difference_cents, 1, 0) over (partition by source_file order by date) as drift_cents
from compared
"""

BALANCE_BREAKS = f"""
with {RECORDS_CTE}, paired as (
    select *, lag(balance) over (partition by source_file order by row_idx) as previous from records
)
select source_file, row_idx, {cents_to_amount_sql("previous")} as previous_balance, {cents_to_amount_sql("signed_cents")} as amount,
    {cents_to_amount_sql("balance")} as balance, {cents_to_amount_sql("balance - previous - signed_cents")} as difference
from paired where balance != previous + signed_cents
"""

STATEMENT_CONTINUITY = f"""
with {RECORDS_CTE}, {RESOLVED_CTE}, summed as (
    select source_file, account_id, min(date) as first_date, max(date) as last_date,
        {cents_to_amount_sql("arg_min(balance - signed_cents, row_idx)")} as opening,
        {cents_to_amount_sql("arg_max(balance, row_idx)")} as closing
    from records join resolved using (source_file)
    where date is not null and balance is not null and account_id is not null
    group by all
)
select *, lag(source_file) over chain as previous_file,
    case when lag(source_file) over chain is null then 'first'
        when opening = lag(closing) over chain then 'continuous'
        when first_date <= lag(last_date) over chain then 'overlap' else 'gap' end as status
from summed
window chain as (partition by account_id order by first_date, last_date, source_file)
"""

LOST_RECORDS = f"""
with {RECORDS_CTE}
select source_file, row_idx, date, {cents_to_amount_sql("signed_cents")} as amount, name
from table_rows where depth > 0 and date is not null
"""

CELL_PARSE_AUDIT = rf"""
with {RECORDS_CTE}, money (source_file, row_idx, field, value, kind, cents) as (
    select source_file, row_idx, 'incoming', incoming_cell, incoming_kind, incoming from records
    union all
    select source_file, row_idx, 'outgoing', outgoing_cell, outgoing_kind, outgoing from records
)
select source_file, row_idx, 'date' as field, date_cell as value, 'unreadable' as problem
from records where date is null
union all
select source_file, row_idx, field, value, if(cents is null, 'unreadable', 'wrong_scale')
from money
where {trim_sql("value")} != ''
    and (cents is null or kind is distinct from 'n' and not regexp_matches({trim_sql("value")}, '[.,]\d\d$'))
"""

RECORD_DETAILS = f"""
with {RECORDS_CTE}, texts as (select source_file, row_idx, {trim_sql("name_cell")} as text from table_rows)
select r.source_file, r.row_idx, r.name, coalesce(list(text order by t.row_idx) filter (text != ''), []) as details
from records r
left join texts t on t.source_file = r.source_file and t.row_idx - r.row_idx between 1 and rows_per_record - 1
group by all
"""

REPEATED_STATEMENTS = """
with contents as (
    select source_file, arrived_at, list((row_idx, cells, kinds) order by row_idx) as content
    from (select distinct * from sheet_rows) join statement_files using (source_file)
    group by all
)
select source_file, first(source_file) over (partition by content order by arrived_at, source_file) as original_file,
    count(*) over (partition by content) as copies
from contents
qualify source_file != original_file
"""
