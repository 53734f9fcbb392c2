"""DuckDB SQL for the final results of the ``streams`` jobs that do not need to parse files."""

from tallyweir.queries.shared_sql import (
    CHECKED_CTE,
    CLASSIFIED_CTE,
    LABELLED_CTE,
    PAGE_ITEMS_CTE,
    USER_RULES_CTE,
    iso_date_sql,
)

STREAM_STAGE_ROWS = f"""
with {LABELLED_CTE} select import_id, row_idx, account_id, date, signed_cents, name from labelled where status = 'new'
"""

STREAM_INTAKE_QUALITY = f"""
with {CHECKED_CTE}
select received_at::date as day, count(*) as received, count(*) filter (reason = 'blank_date') as blank_date,
    count(*) filter (reason = 'bad_date') as bad_date, count(*) filter (reason = 'bad_amount') as bad_amount,
    count(*) filter (reason = 'zero_amount') as zero_amount, count(*) filter (reason is null) as importable
from checked group by all
"""

STREAM_CATEGORY_TOTALS = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}
select account_id, strftime(date, '%Y-%m') as month, coalesce(rule_category, 'unclassified') as category,
    count(*) as entries, sum(signed_amount_cents)::bigint as net_cents
from classified where date is not null and signed_amount_cents != 0
group by all
"""

STREAM_LEDGER_CHANGES = """
select entry_id, bool_or(change_type = 'delete') as deleted,
    if(deleted, null, last(category_id order by requested_at, change_id)) as category_id,
    count(distinct change_id) as changes
from ledger_changes
where change_type in ('delete', 'set_category') and entry_id in (select id from ledger_entries)
group by entry_id
"""

STREAM_PAGE_MIRROR = f"""
with {PAGE_ITEMS_CTE}
select id, page_id, account_id, {iso_date_sql("date")} as date, name, signed_amount_cents, category_id
from page_items where endpoint = 'transactions' and id != ''
qualify row_number() over (partition by id order by fetched_at desc, page_id desc, item_idx desc) = 1
"""
