-- Time-weighted click co-visitation: one vote per session and pair at its latest e.ts.
with ev as (select distinct session, aid, ts, type from train_events),
r as (select min(ts) as t0, max(ts) as t1 from ev),
k as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from ev) where rn <= 30),
v as (
  select a.session, a.aid, b.aid as aid_right, max(a.ts) as ts
  from k a join k b on a.session = b.session and a.aid <> b.aid and a.ts - b.ts < 86400000
  group by 1, 2, 3)
select aid, aid_right,
       sum(case when r.t1 = r.t0 then 1.0 else 1 + 3.0 * (ts - r.t0) / (r.t1 - r.t0) end)::double as weight
from v, r group by aid, aid_right
