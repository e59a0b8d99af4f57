-- Per type: events, items reached, mean and median distinct sessions per reached item.
with ev as (select distinct session, aid, ts, type from train_events),
pi as (select type, aid, count(*) as n, count(distinct session) as s from ev group by type, aid)
select type, sum(n)::bigint as n_events, count(*) as n_items, avg(s)::double as mean_sessions_per_item,
       median(s)::double as median_sessions_per_item
from pi group by type
