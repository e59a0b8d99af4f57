-- Votes of the three sources per distinct item of a key, ignoring position; the 20 most voted.
with r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
l as (select source, session_type, max(items) as items from n group by 1, 2),
v as (select distinct source, session_type, unnest(items) as aid from l),
c as (select session_type, aid, sum(1.0) as votes from v group by 1, 2),
t as (select *, row_number() over (partition by session_type order by votes desc, aid) as r from c)
select session_type, array_to_string(list(aid::varchar order by r), ' ') as labels from t where r <= 20 group by 1
