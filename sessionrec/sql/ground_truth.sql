-- Future targets after the cutoff: the first future click, distinct future carts and orders.
with ev as (select distinct session, aid, ts, type from train_events),
fut as (
  select * from ev
  where ts >= 1740355200000 and session in (select session from ev where ts < 1740355200000))
select session, 'clicks' as type, [arg_min(aid, (ts, type, aid))] as ground_truth from fut where type = 0 group by session
union all
select session, 'carts', list_sort(list(distinct aid)) from fut where type = 1 group by session
union all
select session, 'orders', list_sort(list(distinct aid)) from fut where type = 2 group by session
