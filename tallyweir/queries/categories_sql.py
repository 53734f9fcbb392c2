"""DuckDB reference queries for ``categories``, excluding the greedy keyword cover."""

from tallyweir.queries.shared_sql import (
    BUILTIN_RULES_CTE,
    CHECKED_CTE,
    CLASSIFIED_CTE,
    USER_RULES_CTE,
    trim_sql,
)

CLASSIFY_BUILTIN_RULES = f"""
with {BUILTIN_RULES_CTE}, {CLASSIFIED_CTE}
select id, name_key, rule_priority::int as rule_no, rule_category as category from classified
"""

CATEGORIZE_IMPORTED_ENTRIES = f"""
with {BUILTIN_RULES_CTE}, {CLASSIFIED_CTE}, {CHECKED_CTE}
select id, rule_category as category,
    case when rule_category is null then 'unclassified' when rule_category_id is null then 'missing_category'
        else 'categorized' end as outcome,
    coalesce(rule_category_id, category_id) as category_id
from classified e
semi join importable r on r.account_id = e.account_id and r.date = e.date and r.cents = e.cents
    and upper(r.name) = upper({trim_sql("e.name")})
"""

RECATEGORIZE_LEDGER = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}
select id, rule_category as category, coalesce(rule_category_id, category_id) as category_id,
    coalesce(rule_category_id, category_id) is distinct from category_id as changed
from classified
"""

MISSING_CATEGORIES = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}
select rule_category as category, count(*) as entries, count(distinct account_id) as accounts
from classified where rule_category is not null and rule_category_id is null
group by all
"""

CATEGORIZE_SUMMARY = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}
select import_id, count(rule_category_id) as categorized, count(rule_category) - categorized as skipped,
    count(*) - count(rule_category) as unclassified,
    list_sort(list_distinct(list(if(rule_category_id is null, rule_category, null)))) as missing_categories
from classified where import_id is not null
group by import_id
"""

RULE_COVERAGE = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}, matches as (
    select priority, priority = rule_priority as wins, category_id, rule_category_id
    from classified join hits using (name_key)
)
select priority, category, count(wins) as matched, count(*) filter (wins) as won,
    count(*) filter (not wins) as shadowed, count(*) filter (wins and category_id = rule_category_id) as agreed,
    count(*) filter (wins and category_id != '' and category_id is distinct from rule_category_id) as disagreed
from rules left join matches using (priority)
group by all
"""

TOP_UNCLASSIFIED_PAYEES = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}, payees as (
    select account_id, payee, count(*) as entries, sum(greatest(-signed_amount_cents, 0))::bigint as outflow_cents
    from classified where rule_priority is null and coalesce(category_id, '') = '' and payee != ''
    group by all
)
select account_id,
    (row_number() over (partition by account_id order by entries desc, outflow_cents desc, payee))::int as rank,
    payee, entries, outflow_cents
from payees qualify rank <= 5
"""

MINE_RULE_KEYWORDS = f"""
with {USER_RULES_CTE}, {CLASSIFIED_CTE}, uses as (
    select unnest(list_distinct(regexp_extract_all(name_key, '[A-Z]{{4,}}'))) as word, category_id, account_id
    from classified where rule_priority is null and category_id != ''
), words as (select word, count(*) as entries, count(distinct account_id) as accounts from uses group by word)
select word, category_id, entries, accounts, count(*) as agreeing
from uses join words using (word)
where entries >= 5 and accounts >= 2
group by all
having agreeing * 5 >= entries * 4
"""
