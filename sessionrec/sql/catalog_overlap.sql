-- Overlap of test items with the training catalogue, rare items and warm items.
with tr as (select distinct session, aid, ts, type from train_events),
te as (
  select distinct e.aid from (select unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
ti as (select aid, count(distinct session) as n, max(type) >= 1 as buy from tr group by aid)
select (select count(*) from ti) as train_items,
       (select count(*) from te) as test_items,
       (select count(*) from te join ti using (aid)) as both_items,
       (select count(*) from (select aid from ti union select aid from te)) as either_items,
       (select count(*) from te left join ti using (aid) where coalesce(ti.n, 0) < 5) as test_rare,
       (select count(*) from te join ti using (aid) where ti.n >= 5 and ti.buy) as test_warm
