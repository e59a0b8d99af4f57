-- Every distinct item of a test session, most recently touched first.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
l as (select session, aid, max((ts, type, aid)) as last from te group by 1, 2)
select session, aid, row_number() over (partition by session order by last desc)::int as rank from l
