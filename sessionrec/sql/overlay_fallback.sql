-- The reranked list where it has a row for the key, else the base list.
with r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
b as (select session_type, max(items) as items from n where source = 'rules_v1' group by 1),
o as (select session_type, max(items) as items from n where source = 'reranked' group by 1)
select b.session_type, array_to_string(list_transform(case when o.session_type is not null then o.items else b.items end, lambda x: x::varchar), ' ') as labels,
       o.session_type is not null as from_overlay
from b left join o using (session_type)
