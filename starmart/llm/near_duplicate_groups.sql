with recursive texts as (
    select
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
shingles as (
    select distinct
        doc_id,
        unnest([words[i : i + 4] for i in generate_series(1, greatest(len(words) - 4, 1))]) as shingle
    from texts
    where len(words) > 0
),
sized as (select *, count(*) over (partition by doc_id) as size from shingles),
links as (
    select a.doc_id as source, b.doc_id as target
    from sized a join sized b on a.shingle = b.shingle and a.doc_id != b.doc_id
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, target from reached join links on source = other
)
select
    doc_id,
    coalesce(any_value(size), 0) as n_shingles,
    min(other) as component_id,
    doc_id = min(other) as kept
from reached left join (select distinct doc_id, size from sized) using (doc_id)
group by doc_id
