-- The 20 latest distinct item-type actions of each test session, the same list for all three types.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
p as (select session, aid, type, min(ts) as f from te group by 1, 2, 3),
r as (select *, row_number() over (partition by session order by f desc, type desc, aid desc) as rank from p),
l as (select session, array_to_string(list(aid::varchar order by rank), ' ') as labels from r where rank <= 20 group by 1)
select session || '_' || t as session_type, labels from l, (values ('clicks'), ('carts'), ('orders')) v(t)
