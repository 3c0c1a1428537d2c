"""DuckDB reference implementations of the corpus queries that can be expressed in SQL. Not designed to scale."""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, [floor(256 * x::double) for x in embedding] as components
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scores as (
    select q.vec_id as query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] for pair in list_zip(q.components, c.components)]), 0)::bigint as score
    from vectors q join vectors c on q.vec_id != c.vec_id
    where q.vec_id % 50 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scores
qualify rank <= 5
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
with split as (
    select doc_id, source, md5(text) as page, string_split(text, chr(10)) as parts from documents where text != ''
), lines as (
    select *, regexp_replace(line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') as bare
    from (select doc_id, source, page, unnest(parts) as line, generate_subscripts(parts, 1) as place from split)
), sites as (
    select source, count(*) as pages from (select distinct source, text from documents) group by source
), boilerplate as (
    select lines.source, bare
    from lines join sites on lines.source is not distinct from sites.source
    where bare != ''
    group by lines.source, bare, pages
    having count(distinct page) >= 4 and count(distinct page) / pages > 0.05
), cleaned as (
    select doc_id, coalesce(string_agg(line, chr(10) order by place) filter (boilerplate.bare is null), '') as kept,
           count(*) as n_lines, count(boilerplate.bare) as n_removed
    from lines left join boilerplate
        on lines.source is not distinct from boilerplate.source and lines.bare = boilerplate.bare
    group by doc_id
)
select doc_id, source, coalesce(kept, text) as text, coalesce(n_lines, 0)::int as n_lines,
       coalesce(n_removed, 0)::int as n_removed
from documents left join cleaned using (doc_id)
"""

BENCHMARK_CONTAMINATION = r"""
with texts as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select false is_item, doc_id id, text from documents union all select true, item_id, text from benchmark)
), starts as (
    select *, list(word) over (partition by is_item, id order by start rows between current row and 12 following) ahead
    from (select is_item, id, unnest(words) as word, generate_subscripts(words, 1) as start from texts)
), windows as (
    select id as item_id, len(ahead) as width, ahead as phrase from starts where is_item and (start = 1 or width = 13)
), phrases as (
    select id, start, width, ahead[:width] as phrase
    from starts, (select distinct width from windows)
    where not is_item
), hits as (
    select id, item_id::varchar as item, unnest(range(start, start + width)) as place
    from phrases join windows using (width, phrase)
), totals as (
    select id, count(distinct place) as hit, count(distinct item) as items,
           string_agg(distinct item, ',' order by item) as listed
    from hits group by id
)
select id as doc_id, len(words) as n_words, coalesce(hit, 0) as n_hit, coalesce(items, 0) as n_items,
       sha256(coalesce(listed, '')) as items_sha256, n_hit > 0 and 20 * n_hit >= n_words as contaminated
from texts left join totals using (id)
where not is_item
"""

REPEATED_PASSAGE_REMOVALS = r"""
with words as (
    select doc_id, unnest(found) as word, generate_subscripts(found, 1) as place
    from (select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as found from documents)
), windows as (
    select *, list(word) over (partition by doc_id order by place rows between current row and 12 following) as ahead
    from words
), judged as (
    select *, len(ahead) = 13 and min(doc_id) over (partition by ahead) < doc_id as repeated from windows
), covered as (
    select *, bool_or(repeated) over (partition by doc_id order by place rows 12 preceding) as removed from judged
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
"""
