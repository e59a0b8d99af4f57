-- Per test-carted item: carting sessions, re-carts, re-carts predicted, past repeat-cart sessions.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
pr as (
  select source, try_cast(regexp_extract(session_type, '^(.*)_([^_]*)$', 1) as bigint) as session,
         regexp_extract(session_type, '^(.*)_([^_]*)$', 2) as type, items from n),
pred as (
  select source, session, type, list_distinct(flatten(list(items[1:20]))) as p from pr
  where session is not null and type in ('clicks', 'carts', 'orders') group by 1, 2, 3),
tc as (select distinct session, aid from te where type = 1),
cl as (select session, ground_truth as l from test_labels where type = 'carts'),
pc as (select session, p from pred where source = 'rules_v1' and type = 'carts'),
x as (
  select tc.aid, tc.session, coalesce(list_contains(cl.l, tc.aid), false) as recart,
         coalesce(list_contains(pc.p, tc.aid), false) as in_pred
  from tc left join cl using (session) left join pc using (session)),
past as (
  select aid, count(*) as past_repeat_sessions from (
    select aid, session from train_events where type = 1 group by aid, session having count(distinct ts) >= 2)
  group by aid)
select aid, count(*) as carted_sessions, count(*) filter (where recart) as recart_sessions,
       count(*) filter (where recart and in_pred) as recart_in_pred, coalesce(any_value(past_repeat_sessions), 0)::bigint as past_repeat_sessions
from x left join past using (aid) group by aid
