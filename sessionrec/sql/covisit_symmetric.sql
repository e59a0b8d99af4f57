-- Co-visitation matrices whose events lie within the period of each other, whichever comes first.
with ev as (select distinct session, aid, ts, type from train_events),
span as (select min(ts) as t0, max(ts) as t1 from ev),
k as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from ev) where rn <= 30),
b as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from ev where type in (1, 2)) where rn <= 30),
day as (
  select l.session, l.aid, r.aid as aid_right, l.ts, r.type as type_right
  from k l join k r on l.session = r.session and l.aid <> r.aid and abs(l.ts - r.ts) < 86400000),
votes as (
  select distinct 'carts_orders' as matrix, session, aid, aid_right, type_right,
    case type_right when 1 then 9.0::double else 0.5::double end as vote from day
  union all
  select distinct 'buy2buy', l.session, l.aid, r.aid, r.type, 1.0::double
  from b l join b r on l.session = r.session and l.aid <> r.aid and abs(l.ts - r.ts) < 1209600000
  union all
  select 'clicks', session, aid, aid_right, null,
    case when any_value(t1) = any_value(t0) then 1.0 else 1 + 3 * (max(ts) - any_value(t0))::double / (any_value(t1) - any_value(t0)) end
  from day, span group by session, aid, aid_right)
select matrix, aid, aid_right, sum(vote) as weight from votes group by matrix, aid, aid_right
