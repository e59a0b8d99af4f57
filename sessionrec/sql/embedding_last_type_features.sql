-- Cosines between each candidate and its session's last clicked, carted and ordered items.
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
c as (
  select distinct session, unnest(items) as aid from pr
  where session is not null and type in ('clicks', 'carts', 'orders')),
cand as (select distinct session, aid from c where aid <> -1),
uv as (
  select aid, list_transform(v, lambda x: x / sqrt(list_sum(list_transform(v, lambda y: y * y)))) as u
  from (select aid, vector::double[] as v from item_vectors where vector is not null)
  where list_sum(list_transform(v, lambda y: y * y)) > 0),
anc as (select session, type as slot, arg_max(aid, (ts, aid)) as anchor from te group by session, type),
x as (
  select cand.session, cand.aid, anc.slot, list_dot_product(a.u, b.u) as cs
  from cand join anc using (session) join uv a on a.aid = cand.aid join uv b on b.aid = anc.anchor)
select cand.session, cand.aid,
       coalesce(max(cs) filter (where slot = 0), -999) as cos_last_click,
       coalesce(max(cs) filter (where slot = 1), -999) as cos_last_cart,
       coalesce(max(cs) filter (where slot = 2), -999) as cos_last_order
from cand left join x using (session, aid) group by cand.session, cand.aid
