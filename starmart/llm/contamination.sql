with texts as (
    select
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) as words
    from (select doc_id, text from documents union all by name select item_id, text from benchmark)
),
windows as (
    select item_id, least(len(words), 13) as size, words[place : place + 12] as passage
    from texts, unnest(generate_series(1, greatest(len(words) - 12, 1))) places(place)
    where doc_id is null and len(words) > 0
),
runs as (
    select
        doc_id,
        size,
        unnest(generate_series(1, len(words) - size + 1)) as place,
        unnest([words[i : i + size - 1] for i in generate_series(1, len(words) - size + 1)]) as passage
    from (
        select doc_id, words, unnest((select list(distinct size) from windows)) as size
        from texts
        where doc_id is not null
    )
),
hits as (
    select
        doc_id,
        count(distinct word) as n_hit,
        count(distinct item_id) as n_items,
        array_to_string(list_sort(list_distinct(list(item_id::varchar))), ',') as items
    from (
        select doc_id, item_id, unnest(range(place, place + size)) as word
        from runs join windows using (size, passage)
    )
    group by doc_id
)
select
    doc_id,
    len(words) as n_words,
    coalesce(n_hit, 0) as n_hit,
    coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) as contaminated
from texts left join hits using (doc_id)
where doc_id is not null
