-- The last event of each session is its target.
with ev as (select distinct session, aid, ts, type from train_events)
select session, aid, ts, type,
       row_number() over (partition by session order by ts desc, type desc, aid desc) = 1 as is_target
from ev
