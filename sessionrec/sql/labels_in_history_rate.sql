-- Share of each test session's future carts and orders already in its history.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
h as (select session, count(*) as length, list_distinct(list(aid)) as h from te group by session),
f as (
  select session, list_distinct(flatten(list(ground_truth))) as f from test_labels
  where type in ('carts', 'orders') group by session)
select session, length, len(f)::bigint as n_future, len(list_intersect(f, h))::bigint as n_seen,
       len(list_intersect(f, h)) / len(f) as share
from h join f using (session) where len(f) > 0
