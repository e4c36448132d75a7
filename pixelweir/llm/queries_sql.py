"""DuckDB equivalents of the SQL-expressible parts of the corpus queries. Expects views named after the tables."""

WORD_METRICS_SQL = r"""
with texts as (
    select doc_id, coalesce(text, '') as text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
runs as (
    select doc_id, start, list(word) over (partition by doc_id order by start rows 4 preceding) as run
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) - 4 as start from texts)
),
windows as (
    select doc_id, start, count(*) over (partition by doc_id, run) as n_found from runs where start >= 1
),
repeats as (
    select doc_id, count(distinct place) as n_repeat_words
    from (select doc_id, unnest(range(start, start + 5)) as place from windows where n_found > 1)
    group by doc_id
),
lines as (
    select doc_id, count(*) - count(distinct line) as n_dup_lines
    from (select doc_id, unnest(string_split(text, chr(10))) as line from texts)
    where regexp_matches(line, '[^\x20\x09-\x0D]')
    group by doc_id
),
measures as (
    select
        doc_id,
        len(words) as n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
        coalesce(n_dup_lines, 0) as n_dup_lines,
        coalesce(n_repeat_words, 0) as n_repeat_words
    from texts left join repeats using (doc_id) left join lines using (doc_id)
)
select *, n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed from measures
"""
