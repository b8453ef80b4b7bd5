-- Distinct text messages above each owner's saved offset, split on '/'.
with msgs as (select distinct * from commands),
unread as (
    select m.owner_id, m.update_id, m.text, string_split(m.text, '/') as parts
    from msgs m left join offsets o on m.owner_id = o.owner_id
    where m.text is not null and (o.last_id is null or m.update_id > o.last_id)
)
select owner_id, update_id, text, parts from unread
