-- Thirteen action statistics per session, prefixed session_.
with ev as (select distinct session, aid, ts, type from train_events),
s as (
  select session, (max(ts) - min(ts)) / 86400000.0 as lifetime_days, count(*) as n_actions,
         count(distinct aid) as n_items, avg(type)::double as buys_rate,
         count(distinct aid) filter (where type = 0) as uniq_clicks,
         count(distinct aid) filter (where type = 1) as uniq_carts,
         count(distinct aid) filter (where type = 2) as uniq_orders,
         count(*) filter (where type = 0) as n_clicks,
         count(*) filter (where type = 1) as n_carts,
         count(*) filter (where type = 2) as n_orders
  from ev group by session)
select session, lifetime_days::double as session_lifetime_days, n_actions as session_n_actions,
       n_items as session_n_items, buys_rate as session_buys_rate,
       uniq_clicks as session_uniq_clicks, uniq_carts as session_uniq_carts, uniq_orders as session_uniq_orders,
       n_clicks as session_n_clicks, n_carts as session_n_carts, n_orders as session_n_orders,
       coalesce(n_carts::double / nullif(n_clicks, 0), 0) as session_cart_click_ratio,
       coalesce(n_orders::double / nullif(n_clicks, 0), 0) as session_order_click_ratio,
       coalesce(n_orders::double / nullif(n_carts, 0), 0) as session_order_cart_ratio
from s
