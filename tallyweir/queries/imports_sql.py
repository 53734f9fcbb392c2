"""DuckDB reference queries for the ``imports`` jobs that take tables as input.

Queries ending in ``_WITHOUT_IDS`` omit the generated entry IDs, which only need to be unique.
"""

from tallyweir.queries.shared_sql import (
    CATEGORY_IDS_CTE,
    CHECKED_CTE,
    ENTRIES_CTE,
    DEDUP_KEY,
    LABELLED_CTE,
    RECORDS_CTE,
    RESOLVED_CTE,
    cents_to_amount_sql,
    name_key,
    trim_sql,
)

_BOOKED_CTE = f"""{LABELLED_CTE}, booked as (
    select * from labelled where status = 'new' qualify import_id = min(import_id) over (partition by {DEDUP_KEY})
)"""

STAGE_IMPORTS = f"""
with {LABELLED_CTE}
select import_id, row_idx, account_id, date, {cents_to_amount_sql("signed_cents")} as amount, name, status, reason from labelled
"""

IMPORT_DRY_RUN = f"""
with {LABELLED_CTE}
select import_id, row_idx, status, date, {cents_to_amount_sql("signed_cents")} as amount, name,
    greatest(count(*) over (partition by import_id, status) - if(status = 'new', 10, 5), 0) as not_shown
from labelled where status != 'rejected'
qualify row_number() over (partition by import_id, status order by row_idx) <= if(status = 'new', 10, 5)
"""

PUBLISH_STAGED_IMPORTS_WITHOUT_IDS = f"""
with {_BOOKED_CTE}
select import_id, row_idx, account_id, date, name, signed_cents as signed_amount_cents, cents as amount_cents
from booked
"""

IMPORT_SHEET_ARCHIVE_WITHOUT_IDS = f"""
with {RECORDS_CTE}, {RESOLVED_CTE}, {ENTRIES_CTE}, {CATEGORY_IDS_CTE}, stated as (
    select source_file, row_idx, account_id, date, {trim_sql("name")} as name, signed_cents,
        abs(signed_cents) as cents, {name_key("name")} as name_key
    from records join resolved using (source_file)
    where account_id is not null and date is not null and signed_cents != 0
), booked as (
    select *, (
        select arg_min(category, priority) from category_rules
        where name_key != '' and regexp_matches(name_key, pattern)
    ) as rule_category
    from stated anti join entries using ({DEDUP_KEY})
    qualify source_file = min(source_file) over (partition by {DEDUP_KEY})
)
select source_file, row_idx, account_id, date, name, signed_cents as signed_amount_cents, rule_category as category,
    rule_category_id as category_id
from booked left join category_ids using (rule_category)
"""

RESUME_PUBLISHING = f"""
with {_BOOKED_CTE}, final_ledger as (
    select account_id, date, signed_amount_cents, false as is_added from ledger_entries
    union all
    select account_id, date, signed_cents, true from booked
)
select account_id, coalesce(strftime(date, '%Y-%m'), '') as month, count(*) as entries, count(*) as distinct_ids,
    count(*) filter (is_added) as added, coalesce(sum(signed_amount_cents), 0)::bigint as net_cents
from final_ledger group by all
"""

WITHDRAW_IMPORTS_WITHOUT_IDS = f"""
with {ENTRIES_CTE}, {CHECKED_CTE}, removed as (select * from entries semi join import_withdrawals using (import_id)),
freed as (
    select {DEDUP_KEY} from removed except select {DEDUP_KEY} from entries anti join import_withdrawals using (import_id)
)
select 'removed' as action, id as source, import_id, account_id, date, name, signed_amount_cents from removed
union all
select 'booked', import_id || ':' || row_idx, import_id, account_id, date, name, signed_cents
from importable anti join import_withdrawals using (import_id) semi join freed using ({DEDUP_KEY})
qualify import_id = min(import_id) over (partition by {DEDUP_KEY})
"""

_DATE_PARSE_ATTEMPTS_SQL = " union all ".join(
    f"select *, {priority} as place, '{spark_format}' as date_format, case when regexp_full_match(date_text, '{pattern}') "
    f"and not contains(date_text, '0000') then try_strptime(date_text, '{strptime_format}')::date end as day from checked"
    for priority, (spark_format, strptime_format, pattern) in enumerate(
        [
            ("yyyy-MM-dd", "%Y-%m-%d", r"\d{4}-\d\d-\d\d"),
            ("dd/MM/yyyy", "%d/%m/%Y", r"\d\d/\d\d/\d{4}"),
            ("MM/dd/yyyy", "%m/%d/%Y", r"\d\d/\d\d/\d{4}"),
            ("d MMM yyyy", "%d %b %Y", r"\d\d? \w{3} \d{4}"),
            (
                "yyyy-MM-dd HH:mm:ss",
                "%Y-%m-%d %H:%M:%S",
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
            ),
        ]
    )
)

IMPORT_BY_DATE_FORMAT = f"""
with {ENTRIES_CTE}, {CHECKED_CTE}, readings as ({_DATE_PARSE_ATTEMPTS_SQL}), chosen as (
    select import_id, place from readings group by import_id, place
    qualify row_number() over (partition by import_id order by count(day) desc, place) = 1
), dated as (
    select import_id, row_idx, account_id, date_format, day as date, signed_cents, cents, name_key
    from readings semi join chosen using (import_id, place)
)
select import_id, row_idx, account_id, date_format, date, signed_cents,
    case when date is null or coalesce(cents, 0) = 0 then 'rejected'
        when known or import_id > min(import_id) over (partition by {DEDUP_KEY}) then 'duplicate' else 'booked' end as status
from dated left join (select distinct {DEDUP_KEY}, true as known from entries) using ({DEDUP_KEY})
"""

IMPORT_CSV_EXPORT = rf"""
with {LABELLED_CTE}, rendered as (
    select *, concat_ws(',', date, {cents_to_amount_sql("signed_cents")},
        if(regexp_matches(name, '[",\r\n]'), '"' || replace(name, '"', '""') || '"', name)) as line
    from labelled where status = 'new'
)
select import_id, account_id, count(*) as row_count,
    e'date,amount,name\r\n' || string_agg(line || e'\r\n', '' order by row_idx) as csv_text
from rendered group by all
"""
