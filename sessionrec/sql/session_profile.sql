-- Per session: first and last time, events, distinct items, mean type code, distinct items per type.
with ev as (select distinct session, aid, ts, type from train_events)
select session, min(ts) as first_ts, max(ts) as last_ts, count(*) as n_events,
       count(distinct aid) as n_items, avg(type)::double as mean_type,
       count(distinct aid) filter (where type = 0) as n_click_items,
       count(distinct aid) filter (where type = 1) as n_cart_items,
       count(distinct aid) filter (where type = 2) as n_order_items
from ev group by session
