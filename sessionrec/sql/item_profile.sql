-- Per item: first and last time, events, distinct sessions, mean type code, distinct sessions per type.
with ev as (select distinct session, aid, ts, type from train_events)
select aid, min(ts) as first_ts, max(ts) as last_ts, count(*) as n_events,
       count(distinct session) as n_sessions, avg(type)::double as mean_type,
       count(distinct session) filter (where type = 0) as n_click_sessions,
       count(distinct session) filter (where type = 1) as n_cart_sessions,
       count(distinct session) filter (where type = 2) as n_order_sessions
from ev group by aid
