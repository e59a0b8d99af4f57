-- Click recall at 20 of the click rules on the local validation split.
with ev as (select distinct session, aid, ts, type from train_events),
train as (select * from ev where ts < 1740355200000),
vs as (select session from ev group by session having min(ts) >= 1740355200000 and min(ts) < 1740960000000),
v as (select * from ev where session in (select session from vs) and aid in (select aid from train)),
vp as (
  select *, row_number() over (partition by session order by ts, type, aid) as pos,
         count(*) over (partition by session) as n
  from v),
te as (select session, aid, ts, type from vp where pos < 1 + ('0x' || substr(md5('42:' || session), 1, 15))::bigint % n),
fut as (select * from vp where pos >= 1 + ('0x' || substr(md5('42:' || session), 1, 15))::bigint % n),
labels as (select session, [arg_min(aid, (ts, type, aid))] as l from fut where type = 0 group by session),
log as (select distinct session, aid, ts, type from (select * from train union all select * from te)),
tr as (select min(ts) as t0, max(ts) as t1 from log),
k as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from log) where rn <= 30),
clk as (
  select aid, aid_right, sum(case when tr.t1 = tr.t0 then 1.0 else 1 + 3.0 * (ts - tr.t0) / (tr.t1 - tr.t0) end) as w from (
    select a.session, a.aid, b.aid as aid_right, max(a.ts) as ts
    from k a join k b on a.session = b.session and a.aid <> b.aid and a.ts - b.ts < 86400000 group by 1, 2, 3), tr
  group by 1, 2),
nb as (select aid, aid_right, row_number() over (partition by aid order by round(w, 9) desc, aid_right) as r from clk qualify r <= 15),
pop as (select aid, row_number() over (order by count(*) desc, aid) as idx from te where type = 0 group by aid qualify idx <= 20),
p as (select *, row_number() over (partition by session order by ts, type, aid) - 1 as i, count(*) over (partition by session) as n from te),
h as (
  select session, aid, row_number() over (partition by session order by max(i) desc) - 1 as hidx, min(i) as fi
  from p group by session, aid),
nh as (select session, count(*) as nh from h group by session),
ls as (
  select p.session, p.aid, round(sum((pow(2, 0.1 + 0.9 * i / (n - 1)) - 1) * case type when 1 then 9 else 0.5 end), 9) as score,
         min(i) as fi
  from p join nh using (session) where nh >= 20 group by 1, 2),
lr as (select session, aid, row_number() over (partition by session order by score desc, fi) as rank from ls qualify rank <= 20),
sh as (select h.* from h join nh using (session) where nh < 20),
votes as (
  select sh.session, nb.aid_right as aid, count(*) as v, min((sh.hidx, nb.r)) as key
  from sh join nb on nb.aid = sh.aid group by 1, 2),
vt as (select *, row_number() over (partition by session order by v desc, key) as vr from votes qualify vr <= 20),
t1 as (select vt.session, vt.aid, vt.vr as idx from vt anti join sh using (session, aid)),
t2 as (
  select s.session, pop.aid, pop.idx from (select distinct session from sh) s cross join pop
  anti join (select session, aid from sh union all select session, aid from t1) x using (session, aid)),
u as (
  select session, aid, 0 as tier, hidx as idx from sh union all select session, aid, 1, idx from t1
  union all select session, aid, 2, idx from t2),
sr as (select session, aid, row_number() over (partition by session order by tier, idx) as rank from u qualify rank <= 20),
recs as (select session, aid, rank from lr union all select session, aid, rank from sr),
pl as (select session, list(aid) as p from recs group by session),
j as (
  select len(list_intersect(list_distinct(l), p)) as h, least(20, len(list_distinct(l))) as g
  from labels join pl using (session))
select count(*) as sessions, coalesce(sum(h), 0)::bigint as hits, coalesce(sum(g), 0)::bigint as gt,
       coalesce(sum(h)::double / nullif(sum(g), 0), 0) as clicks_recall
from j
