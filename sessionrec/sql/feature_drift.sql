-- Binned shares of each session action feature for sessions starting before and after 1740355200000.
with f as (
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
),
sides as (
  select session, case when min(ts) < 1740355200000 then 'a' else 'b' end as side
  from (select distinct session, aid, ts, type from train_events) group by session),
wide as (select f.*, sides.side from f join sides using (session)),
long as (
  select side, feature, value from (
    unpivot (select side,
         session_lifetime_days::double as session_lifetime_days,
         session_n_actions::double as session_n_actions,
         session_n_items::double as session_n_items,
         session_buys_rate::double as session_buys_rate,
         session_uniq_clicks::double as session_uniq_clicks,
         session_uniq_carts::double as session_uniq_carts,
         session_uniq_orders::double as session_uniq_orders,
         session_n_clicks::double as session_n_clicks,
         session_n_carts::double as session_n_carts,
         session_n_orders::double as session_n_orders,
         session_cart_click_ratio::double as session_cart_click_ratio,
         session_order_click_ratio::double as session_order_click_ratio,
         session_order_cart_ratio::double as session_order_cart_ratio
         from wide)
    on session_lifetime_days, session_n_actions, session_n_items, session_buys_rate, session_uniq_clicks, session_uniq_carts, session_uniq_orders, session_n_clicks, session_n_carts, session_n_orders, session_cart_click_ratio, session_order_click_ratio, session_order_cart_ratio into name feature value value)
  where value is not null),
cum as (
  select *, count(*) over (partition by feature, side order by value range between unbounded preceding and current row) as c,
         count(*) over (partition by feature, side) as n
  from long),
cut as (select feature, side, min(value) filter (where c::double / n >= 0.95) as p from cum group by 1, 2),
kept as (select long.* from long join cut using (feature, side) where value <= p),
rng as (select feature, min(value) as lo, max(value) as hi from kept group by feature),
binned as (
  select kept.feature, kept.side,
         case when hi > lo then least(floor((value - lo) / ((hi - lo) / 20)), 19) else 0 end::int as bin
  from kept join rng using (feature)),
counts as (select feature, side, bin, count(*) as c from binned group by 1, 2, 3),
totals as (select feature, side, count(*) as total from kept group by 1, 2),
grid as (
  select totals.*, rng.lo, rng.hi, unnest(range(0, case when hi > lo then 20 else 1 end)) as bin
  from totals join rng using (feature))
select grid.feature, grid.side, grid.bin::int as bin,
       (lo + grid.bin * case when hi > lo then (hi - lo) / 20 else 0.0 end)::double as lo_edge,
       coalesce(counts.c, 0)::double / total as share
from grid left join counts using (feature, side, bin)
