with rules (column_name, kind, max_length) as (
    values
        ('website_session_id', 'bigint', null), ('created_at', 'time', null),
        ('user_id', 'bigint', null), ('is_repeat_session', 'smallint', null),
        ('utm_source', 'text', 12), ('utm_campaign', 'text', 20), ('utm_content', 'text', 15),
        ('device_type', 'text', 20), ('http_referer', 'text', 30)
),
cells as (
    select
        import_row_id,
        sheet_name,
        column_name,
        nullif(trim(raw, ' '), '') as cell,
        cell is not null and not case kind
            when 'bigint'
                then regexp_full_match(cell, '-?[0-9]+') and try_cast(cell as bigint) is not null
            when 'smallint'
                then regexp_full_match(cell, '-?[0-9]+') and try_cast(cell as smallint) is not null
            when 'time'
                then cell is not distinct from strftime(try_cast(cell as timestamp), '%Y-%m-%d %X')
                    and length(cell) = 19 and cell >= '0001'
            else true
        end as is_uncastable,
        coalesce(length(cell) > max_length, false) as is_too_long
    from (
        from session_imports unpivot include nulls (
            raw for column_name in (columns(* exclude (import_row_id, sheet_name)))
        )
    )
    join rules using (column_name)
),
import_rows as (
    select
        import_row_id,
        sheet_name,
        bool_or(is_uncastable or is_too_long) as has_bad_cell,
        max(try_cast(cell as bigint))
            filter (column_name = 'website_session_id' and not is_uncastable) as id
    from cells
    group by all
),
judged as (
    select
        sheet_name,
        has_bad_cell
            or id is null
            or count(*) over (partition by id) > 1
            or id in (select website_session_id from website_sessions) as is_bad
    from import_rows
)
select
    sheet_name,
    count(*) as row_count,
    count(*) filter (is_bad) as bad_rows,
    if(bad_rows = 0, 'appended', 'rejected') as status,
    if(bad_rows = 0, row_count, 0) as rows_appended
from judged
group by sheet_name
