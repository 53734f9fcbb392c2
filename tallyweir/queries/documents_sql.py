"""DuckDB reference queries for the JSON page queries in ``documents``."""

from tallyweir.queries.shared_sql import PAGE_ITEMS_CTE

LEDGER_PAGES_FLATTEN = f"""
with {PAGE_ITEMS_CTE}
select page_id, item_idx, account_id, id, date, name, signed_amount_cents, amount_cents, category_id
from page_items where endpoint = 'transactions'
"""

ACCOUNTS_LOAD = f"""
with {PAGE_ITEMS_CTE} select page_id, item_idx as position, id, name from page_items where endpoint = 'accounts'
"""

CATEGORIES_LOAD = f"""
with {PAGE_ITEMS_CTE}
select page_id, name, arg_max(id, item_idx) as id
from page_items where endpoint = 'categories' and id != '' and name is not null
group by all
"""

PAGE_FETCH_AUDIT = f"""
with {PAGE_ITEMS_CTE}, announced as (
    select fetch_id, max(try_cast(doc ->> '$.pagination.total_pages' as bigint)) as expected_pages,
        max(try_cast(doc ->> '$.pagination.total_count' as bigint)) as expected_entries
    from bodies where endpoint = 'transactions' group by all
)
select fetch_id, expected_pages, expected_entries, count(distinct page_no) as pages_read,
    count(distinct nullif(id, '')) as entries_read,
    case when expected_pages is null or expected_entries is null then 'unknown'
        when pages_read >= expected_pages and entries_read >= expected_entries then 'complete'
        else 'incomplete' end as status
from announced left join (from page_items where endpoint = 'transactions') using (fetch_id)
group by fetch_id, expected_pages, expected_entries
"""
