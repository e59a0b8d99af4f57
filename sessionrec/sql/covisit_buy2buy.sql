-- Buy2buy co-visitation: carts and orders only, 30 latest, 14 days, one vote per (aid, aid_right, right type).
with ev as (select distinct session, aid, ts, type from train_events where type in (1, 2)),
k as (select * from (select *, row_number() over (partition by session order by ts desc, type desc, aid desc) as rn from ev) where rn <= 30),
v as (
  select distinct a.session, a.aid, b.aid as aid_right, b.type as type_right
  from k a join k b on a.session = b.session and a.aid <> b.aid and a.ts - b.ts < 1209600000)
select aid, aid_right, count(*)::double as weight from v group by aid, aid_right
