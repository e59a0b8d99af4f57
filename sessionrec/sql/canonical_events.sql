-- Training log and ingested test events, without exact repeats, labelled by split.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders'))
select distinct session, aid, ts, type, 'train' as split from train_events
union all
select session, aid, ts, type::int, 'test' from te
