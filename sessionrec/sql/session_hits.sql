-- Distinct hits of the reranked first 20 items and capped label counts per session and type.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
inp as (select session from test_sessions where len(events) > 0 group by session),
r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
pr as (
  select source, try_cast(regexp_extract(session_type, '^(.*)_([^_]*)$', 1) as bigint) as session,
         regexp_extract(session_type, '^(.*)_([^_]*)$', 2) as type, items[1:20] as items from n),
pred as (
  select source, session, type, list_distinct(flatten(list(items))) as p from pr
  where session is not null and type in ('clicks', 'carts', 'orders') group by 1, 2, 3),
lab as (select session, type, list_distinct(ground_truth) as l from test_labels where session in (select session from inp)),
pp as (select session, type, p from pred where source = 'reranked' and session in (select session from inp))
select session, type, len(list_intersect(coalesce(p, []), coalesce(l, [])))::int as hits,
       least(20, len(coalesce(l, [])))::int as gt_count, len(coalesce(p, []))::int as n_pred
from pp full outer join lab using (session, type)
