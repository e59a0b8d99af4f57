-- Labels of the local validation set: truncated sessions starting in [start, end) on train items.
with ev as (select distinct session, aid, ts, type from train_events),
tr as (select * from ev where ts < 1740355200000),
vs as (select session from ev group by session having min(ts) >= 1740355200000 and min(ts) < 1740960000000),
v as (select * from ev where session in (select session from vs) and aid in (select aid from tr)),
p as (
  select *, row_number() over (partition by session order by ts, type, aid) as pos,
         count(*) over (partition by session) as n
  from v),
fut as (select * from p where pos >= 1 + ('0x' || substr(md5('42:' || session), 1, 15))::bigint % n)
select session, 'clicks' as type, [arg_min(aid, (ts, type, aid))] as ground_truth from fut where type = 0 group by session
union all
select session, 'carts', list_sort(list(distinct aid)) from fut where type = 1 group by session
union all
select session, 'orders', list_sort(list(distinct aid)) from fut where type = 2 group by session
