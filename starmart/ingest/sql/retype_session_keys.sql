with cells as (
    select
        import_row_id,
        sheet_name,
        nullif(trim(website_session_id, ' '), '') as cell,
        if(regexp_full_match(cell, '-?[0-9]+'), try_cast(cell as bigint), null) as id,
        cell is not null and id is null as offends
    from session_imports
),
sheets as (select *, bool_or(offends) over (partition by sheet_name) as is_refused from cells)
select
    import_row_id,
    sheet_name,
    if(is_refused, null, id) as website_session_id,
    case when offends then 'unconvertible' when is_refused then 'held' else 'converted' end
        as status
from sheets
