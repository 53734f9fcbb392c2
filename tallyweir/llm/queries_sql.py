"""DuckDB reference queries for the corpus results that are expressible in SQL. Written for clarity, not for scale."""

import string

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LOWER_WORDS = f"regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN})"

NEAR_DUPLICATES_SQL = f"""
with recursive worded as (select doc_id, {_LOWER_WORDS} as words from documents),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i : i + 3], ' ') for i in range(1, greatest(len(words) - 2, 2))]) as shingle
    from worded where len(words) > 0
), sizes as (select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by all),
shared as (
    select one.doc_id as a, other.doc_id as b, count(*) as common
    from shingles one join shingles other using (shingle) group by all
), links as (
    select a, b from shared join sizes one on one.doc_id = a join sizes other on other.doc_id = b
    where 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reached (doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, b from reached join links on a = other
)
select doc_id, n_shingles, min(other) as component_id, doc_id = min(other) as kept
from sizes join reached using (doc_id) group by doc_id, n_shingles
"""

QUALITY_COUNTS_SQL = f"""
with parts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) as words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) as n_symbols,
        [line for line in string_split(coalesce(text, ''), chr(10)) if regexp_matches(line, {_WORD_PATTERN})] as lines
    from documents
), windows as (
    select doc_id, unnest([{{'place': i, 'three': words[i : i + 2]}} for i in range(1, len(words) - 1)], max_depth := 2)
    from parts
), repeated as (
    select doc_id, place from windows qualify count(*) over (partition by doc_id, three) > 1
), repeats as (
    select doc_id, count(distinct word) as n
    from (select doc_id, unnest([place, place + 1, place + 2]) as word from repeated) group by all
)
select doc_id, len(words) as n_words, coalesce(list_sum([length(word) for word in words]), 0)::bigint as word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(n, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from parts left join repeats using (doc_id)
"""

# Requires a held_out table with a doc_id column, since DuckDB has no CRC-32 function.
WORD_COUNT_SCORES_SQL = f"""
with tokens as (select doc_id, unnest(list_append({_LOWER_WORDS}, ' end')) as token from documents),
counts as (select token, count(*) as uses from tokens anti join held_out using (doc_id) group by all)
select doc_id, count(*) as n_tokens, count(uses) as n_known, (select sum(uses)::bigint from counts) as train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (select sum(uses) + count(*) + 1 from counts))) as base_score
from tokens left join counts using (token) group by doc_id
"""
