-- Action weights: 10 per click, 30 per cart, 60 per order of each session-item pair.
with ev as (select distinct session, aid, ts, type from train_events)
select session, aid, sum(case type when 0 then 10 when 1 then 30 else 60 end)::double as weight
from ev group by session, aid
