-- Recency-weighted TF-IDF item-kNN scores of the test sessions over the log of training and test events.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
log as (select distinct session, aid, ts, type from (select session, aid, ts, type from train_events union all select * from te)),
p as (
  select *, row_number() over (partition by session order by ts, type, aid) - 1 as i,
         count(*) over (partition by session) as n
  from log),
w as (
  select session, aid,
         sum(case when n = 1 then 1.0 else pow(2, 0.1 + 0.9 * i / (n - 1)) - 1 end
             * case type when 0 then 1 when 1 then 3 else 6 end) as w
  from p group by session, aid),
nn as (select count(distinct aid)::double as n from w),
d as (select session, count(*) as d from w group by session),
x as (select session, aid, sqrt(w) * ln(nn.n / (1 + d.d)) as x from w join d using (session), nn),
nrm as (select aid, sqrt(sum(x * x)) as nrm from x group by aid having sqrt(sum(x * x)) > 0),
s as (
  select a.aid, b.aid as aid_right, round(sum(a.x * b.x) / (na.nrm * nb.nrm), 9) as sim
  from x a join x b using (session) join nrm na on na.aid = a.aid join nrm nb on nb.aid = b.aid
  group by a.aid, b.aid, na.nrm, nb.nrm),
nb as (select * from (select *, row_number() over (partition by aid order by sim desc, aid_right) as r from s) where r <= 200),
sw as (select * from w where session in (select session from te)),
sc as (select sw.session, nb.aid_right as aid, round(sum(sw.w * nb.sim), 9) as score from sw join nb on nb.aid = sw.aid group by 1, 2),
rk as (select *, row_number() over (partition by session order by score desc, aid) as rank from sc)
select session, aid, score, rank::int as rank from rk where rank <= 100
