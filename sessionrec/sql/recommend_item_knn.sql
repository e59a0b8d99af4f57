-- Test-session action weights times cosine item-kNN similarities, the best 100 per session.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
ev as (select distinct session, aid, ts, type from train_events),
w as (select session, aid, sum(case type when 0 then 10 when 1 then 30 else 60 end)::double as x from ev group by 1, 2),
nrm as (select aid, sqrt(sum(x * x)) as nn from w group by aid),
s as (
  select a.aid, b.aid as aid_right, round(sum(a.x * b.x) / (na.nn * nb.nn), 9) as sim
  from w a join w b using (session) join nrm na on na.aid = a.aid join nrm nb on nb.aid = b.aid
  group by a.aid, b.aid, na.nn, nb.nn),
nb as (select * from (select *, row_number() over (partition by aid order by sim desc, aid_right) as rank from s) where rank <= 100),
tw as (select session, aid, sum(case type when 0 then 10 when 1 then 30 else 60 end)::double as w from te group by 1, 2),
sc as (select tw.session, nb.aid_right as aid, round(sum(tw.w * nb.sim), 9) as score from tw join nb on nb.aid = tw.aid group by 1, 2),
r as (select *, row_number() over (partition by session order by score desc, aid) as rank from sc)
select session, aid, score, rank::int as rank from r where rank <= 100
