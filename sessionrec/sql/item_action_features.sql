-- Thirteen action statistics per item, counting distinct sessions, prefixed item_.
with ev as (select distinct session, aid, ts, type from train_events),
s as (
  select aid, (max(ts) - min(ts)) / 86400000.0 as lifetime_days, count(*) as n_actions,
         count(distinct session) as n_sessions, avg(type)::double as buys_rate,
         count(distinct session) filter (where type = 0) as uniq_clicks,
         count(distinct session) filter (where type = 1) as uniq_carts,
         count(distinct session) filter (where type = 2) as uniq_orders,
         count(*) filter (where type = 0) as n_clicks,
         count(*) filter (where type = 1) as n_carts,
         count(*) filter (where type = 2) as n_orders
  from ev group by aid)
select aid, lifetime_days::double as item_lifetime_days, n_actions as item_n_actions,
       n_sessions as item_n_sessions, buys_rate as item_buys_rate,
       uniq_clicks as item_uniq_clicks, uniq_carts as item_uniq_carts, uniq_orders as item_uniq_orders,
       n_clicks as item_n_clicks, n_carts as item_n_carts, n_orders as item_n_orders,
       coalesce(n_carts::double / nullif(n_clicks, 0), 0) as item_cart_click_ratio,
       coalesce(n_orders::double / nullif(n_clicks, 0), 0) as item_order_click_ratio,
       coalesce(n_orders::double / nullif(n_carts, 0), 0) as item_order_cart_ratio
from s
