"""DuckDB reference queries for the ``insights`` jobs with exact results."""

from tallyweir.queries.shared_sql import CLASSIFIED_CTE, ENTRIES_CTE, USER_RULES_CTE

_TRANSFER_LEGS_CTE = """sides as (
    select id, account_id, signed_amount_cents as cents, regexp_extract(upper(name), 'TF[0-9]{12}') as code
    from ledger_entries where signed_amount_cents != 0 and code != ''
)"""

MONTHLY_CATEGORY_CASHFLOW = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}, moves as (
    select account_id as a, strftime(date, '%Y-%m') as m, signed_amount_cents as signed,
        coalesce(nullif(category_id, ''), rule_category_id, 'uncategorized') as c
    from classified where date is not null and signed_amount_cents != 0
)
select case when a is null then 'total' when m is null then 'account' when c is null then 'month'
        else 'category' end as level,
    coalesce(a, 'all') as account_id, coalesce(m, 'all') as month, coalesce(c, 'all') as category_id,
    count(*) as entries, sum(greatest(signed, 0))::bigint as inflow_cents,
    sum(greatest(-signed, 0))::bigint as outflow_cents
from moves group by rollup (a, m, c) having count(*) > 0
"""

DAILY_ACCOUNT_BALANCE = """
select distinct account_id, date,
    (sum(signed_amount_cents) over (partition by account_id, date))::bigint as net_cents,
    (sum(signed_amount_cents) over (partition by account_id order by date))::bigint as balance_cents,
    (sum(greatest(-signed_amount_cents, 0))
        over (partition by account_id order by date range interval 29 days preceding))::bigint as outflow_30d_cents
from ledger_entries where date is not null and signed_amount_cents != 0
"""

RECURRING_PAYMENTS = f"""
with {ENTRIES_CTE}, runs as (
    select *, year(date) * 12 + month(date) - dense_rank()
        over (partition by account_id, name_key, signed_amount_cents order by date_trunc('month', date)) as run
    from entries where date is not null and signed_amount_cents != 0 and name_key != ''
)
select account_id, name_key, signed_amount_cents, strftime(min(date), '%Y-%m') as first_month,
    strftime(max(date), '%Y-%m') as last_month, count(distinct date_trunc('month', date))::int as months,
    count(*) as entries
from runs group by account_id, name_key, signed_amount_cents, run
having months >= 3
"""

AMOUNT_OUTLIERS = f"""
with {ENTRIES_CTE}, outflows as (from entries where signed_amount_cents < 0 and payee != ''), medians as (
    select payee, list(cents order by cents)[(count(*) + 1) // 2] as median_cents
    from outflows group by payee having count(*) >= 10
)
select id, payee, cents, median_cents, if(cents > median_cents, 'high', 'low') as direction
from outflows join medians using (payee)
where cents > 20 * median_cents or 20 * cents < median_cents
"""

TRANSFER_PAIRS = f"""
with {_TRANSFER_LEGS_CTE}, codes as (
    select code, min(id) filter (cents < 0) as out_id, min(id) filter (cents > 0) as in_id, count(*) as entries
    from sides group by code
)
select codes.code, out_id, in_id,
    case when out_id is null or in_id is null then 'one_sided'
        when o.account_id != i.account_id and o.cents + i.cents = 0 then 'paired' else 'mismatch' end as status,
    entries
from codes left join sides o on o.id = out_id left join sides i on i.id = in_id
"""

LINKED_ACCOUNT_GROUPS = f"""
with recursive {_TRANSFER_LEGS_CTE}, links as (
    select distinct x.account_id as a, y.account_id as b
    from sides x join sides y on x.code = y.code and x.cents = -y.cents
), reached (account_id, other) as (
    select distinct account_id, account_id from ledger_entries
    union
    select b, other from reached join links on account_id = a where other < b
)
select account_id, min(other) as group_id, count(*) over (partition by min(other)) as accounts
from reached group by account_id
"""
