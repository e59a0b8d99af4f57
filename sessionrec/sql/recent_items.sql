-- Items of each session's last five events, latest first.
with ev as (select distinct session, aid, ts, type from train_events),
p as (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) - 1 as slot from ev)
select session, max(aid) filter (where slot = 0) as recent_0, max(aid) filter (where slot = 1) as recent_1,
       max(aid) filter (where slot = 2) as recent_2, max(aid) filter (where slot = 3) as recent_3,
       max(aid) filter (where slot = 4) as recent_4
from p group by session
