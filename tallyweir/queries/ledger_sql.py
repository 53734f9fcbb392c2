"""DuckDB reference queries for the ``ledger`` jobs."""

from tallyweir.queries.shared_sql import (
    ENTRIES_CTE,
    DEDUP_KEY,
    PAGE_ITEMS_CTE,
    cents_to_amount_sql,
    iso_date_sql,
)

_DELETED_IDS_SQL = "select entry_id from ledger_changes where change_type = 'delete' and entry_id is not null"
_SYNC_COLUMNS = (
    "id, account_id, date, name, signed_amount_cents, amount_cents, category_id"
)

LEDGER_DEDUP_KEYS = f"""
with {ENTRIES_CTE} select {DEDUP_KEY}, count(*) as entries from entries where date is not null and cents != 0 group by all
"""

DELETE_ENTRIES = f"""
with marked as (select *, id in ({_DELETED_IDS_SQL}) as gone from ledger_entries)
select account_id, count(*) filter (gone) as deleted, count(*) filter (not gone) as remaining,
    coalesce(sum(signed_amount_cents) filter (not gone), 0)::bigint as remaining_cents
from marked group by all
"""

APPLY_LEDGER_CHANGES = f"""
with winners as (
    select * from ledger_changes where change_type = 'set_category'
    qualify row_number() over (partition by entry_id order by requested_at desc, change_id desc) = 1
)
select id, account_id, date, name, signed_amount_cents,
    if(change_id is null, e.category_id, w.category_id) as category_id, change_id
from ledger_entries e left join winners w on entry_id = id
where id not in ({_DELETED_IDS_SQL})
"""

REMOVE_DOUBLE_POSTED = f"""
with {ENTRIES_CTE}
select id, import_id, min(import_id) over (partition by {DEDUP_KEY}) as kept_import_id
from entries where date is not null and cents != 0
qualify import_id > kept_import_id
"""

SYNC_LEDGER_FROM_PAGES = f"""
with {PAGE_ITEMS_CTE}, fetched as (
    select * replace ({iso_date_sql("date")} as date) from page_items
    where endpoint = 'transactions' and account_id is not null and id != ''
    qualify row_number() over (partition by id order by fetched_at desc, page_id desc, item_idx desc) = 1
), differing as (select {_SYNC_COLUMNS} from fetched except select {_SYNC_COLUMNS} from ledger_entries)
select differing.*, import_id, if(created_at is null, 'inserted', 'updated') as action
from differing left join ledger_entries using (id)
union all
select {_SYNC_COLUMNS}, import_id, 'unchanged' from ledger_entries anti join differing using (id)
"""

LEDGER_CSV_EXPORT = f"""
with named as (select id, arg_max(coalesce(name, ''), position) as name from categories where id != '' group by id)
select date::text as date, {cents_to_amount_sql("signed_amount_cents")} as amount, coalesce(e.name, '') as name,
    'IDR' as currency, coalesce(c.name, '') as category, '' as tags, coalesce(a.name, '') as account, '' as notes
from ledger_entries e left join named c on c.id = category_id left join accounts a on a.id = account_id
where date is not null and signed_amount_cents != 0
"""
