-- Recall reachable from history alone and from history plus the rules_v1 predictions.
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
h as (select session, list_distinct(list(aid)) as h from te group by session),
lab as (
  select session, type, list_distinct(ground_truth) as l from test_labels
  where len(ground_truth) > 0 and session in (select session from h)),
j as (
  select lab.type, lab.l, h.h, list_distinct(list_concat(h.h, coalesce(pred.p, []))) as hp
  from lab join h using (session)
  left join pred on pred.source = 'rules_v1' and pred.session = lab.session and pred.type = lab.type)
select type,
       coalesce(sum(len(list_intersect(l, h)))::double / nullif(sum(least(len(l), len(h))), 0), 0) as recall_history,
       coalesce(sum(len(list_intersect(l, hp)))::double / nullif(sum(least(len(l), len(hp))), 0), 0) as recall_history_plus_pred
from j group by type
