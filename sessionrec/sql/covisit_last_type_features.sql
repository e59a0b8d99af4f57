-- Co-visitation weight from each candidate to its session's last clicked, carted and ordered item.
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
ev as (select distinct session, aid, ts, type from train_events),
k as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from ev) where rn <= 30),
kb as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from ev where type in (1, 2)) where rn <= 30),
tr as (select min(ts) as t0, max(ts) as t1 from ev),
co as (
  select aid, aid_right, sum(case type_right when 0 then 0.5 when 1 then 9 else 0.5 end) as w from (
    select distinct a.session, a.aid, b.aid as aid_right, b.type as type_right
    from k a join k b on a.session = b.session and a.aid <> b.aid and a.ts - b.ts < 86400000) group by 1, 2),
b2b as (
  select aid, aid_right, count(*)::double as w from (
    select distinct a.session, a.aid, b.aid as aid_right, b.type as type_right
    from kb a join kb b on a.session = b.session and a.aid <> b.aid and a.ts - b.ts < 1209600000) group by 1, 2),
clk as (
  select aid, aid_right, sum(case when tr.t1 = tr.t0 then 1.0 else 1 + 3.0 * (ts - tr.t0) / (tr.t1 - tr.t0) end) as w from (
    select a.session, a.aid, b.aid as aid_right, max(a.ts) as ts
    from k a join k b on a.session = b.session and a.aid <> b.aid and a.ts - b.ts < 86400000 group by 1, 2, 3), tr
  group by 1, 2),
anc as (select session, type as slot, arg_max(aid, (ts, aid)) as anchor from te group by session, type),
x as (select cand.session, cand.aid, anc.slot, anc.anchor from cand join anc using (session))
select cand.session, cand.aid,
       coalesce(max(co.w) filter (where slot = 0), 0)::double as co_last_click,
       coalesce(max(co.w) filter (where slot = 1), 0)::double as co_last_cart,
       coalesce(max(co.w) filter (where slot = 2), 0)::double as co_last_order,
       coalesce(max(b2b.w) filter (where slot = 0), 0)::double as b2b_last_click,
       coalesce(max(b2b.w) filter (where slot = 1), 0)::double as b2b_last_cart,
       coalesce(max(b2b.w) filter (where slot = 2), 0)::double as b2b_last_order,
       coalesce(max(clk.w) filter (where slot = 0), 0)::double as clk_last_click,
       coalesce(max(clk.w) filter (where slot = 1), 0)::double as clk_last_cart,
       coalesce(max(clk.w) filter (where slot = 2), 0)::double as clk_last_order
from cand left join x using (session, aid)
left join co on co.aid = x.aid and co.aid_right = x.anchor
left join b2b on b2b.aid = x.aid and b2b.aid_right = x.anchor
left join clk on clk.aid = x.aid and clk.aid_right = x.anchor
group by cand.session, cand.aid
