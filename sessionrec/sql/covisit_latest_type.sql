-- One vote per session and pair worth 1, 3 or 6 by the type of the latest qualifying right event.
with ev as (select distinct session, aid, ts, type from train_events),
k as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from ev) where rn <= 30),
v as (
  select a.session, a.aid, b.aid as aid_right, arg_max(b.type, (b.ts, b.type, b.aid)) as t
  from k a join k b on a.session = b.session and a.aid <> b.aid and a.ts - b.ts < 86400000
  group by 1, 2, 3)
select aid, aid_right, sum(case t when 0 then 1 when 1 then 3 else 6 end)::double as weight
from v group by aid, aid_right
