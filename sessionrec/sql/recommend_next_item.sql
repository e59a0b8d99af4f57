-- Last 20 events of long sessions; otherwise history, frequent next items, then popular items.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
ev as (select distinct session, aid, ts, type from train_events),
tr as (
  select aid, lead(aid) over (partition by session, ts // 86400000 order by ts, type, aid) as aid_next from ev),
tc as (select aid, aid_next, count(*) as n from tr where aid_next is not null group by 1, 2),
nx as (select * from (select *, row_number() over (partition by aid order by n desc, aid_next) as r from tc) where r <= 50),
pop as (select aid, row_number() over (order by count(*) desc, aid) as idx from ev group by aid),
n as (select session, count(*) as n from te group by session),
lng as (
  select session, aid, row_number() over (partition by session order by type desc, ts desc, aid desc) as r
  from te join n using (session) where n >= 20 qualify r <= 20),
sh as (select te.* from te join n using (session) where n < 20),
h as (select session, aid, row_number() over (partition by session order by max((ts, type, aid)) desc) as idx from sh group by 1, 2),
sums as (
  select h.session, nx.aid_next as aid, sum(nx.n) as c from h join nx on nx.aid = h.aid
  where (h.session, nx.aid_next) not in (select (session, aid) from h) group by 1, 2),
t1 as (select session, aid, row_number() over (partition by session order by c desc, aid) as idx from sums qualify idx <= 40),
t2 as (
  select s.session, pop.aid, pop.idx from (select distinct session from h) s cross join (select * from pop where idx <= 60) pop
  where (s.session, pop.aid) not in (select (session, aid) from h union all select (session, aid) from t1)),
u as (
  select session, aid, 0 as tier, idx from h union all select session, aid, 1, idx from t1
  union all select session, aid, 2, idx from t2),
sr as (select session, aid, row_number() over (partition by session order by tier, idx) as rank from u)
select session, rank::int as rank, aid from sr where rank <= 20
union all
select session, (21 - r)::int as rank, aid from lng
