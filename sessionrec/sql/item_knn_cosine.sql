-- Cosine item kNN over action weights, 100 neighbours including the item itself.
with ev as (select distinct session, aid, ts, type from train_events),
w as (select session, aid, sum(case type when 0 then 10 when 1 then 30 else 60 end)::double as x from ev group by 1, 2),
nrm as (select aid, sqrt(sum(x * x)) as nn from w group by aid),
s as (
  select a.aid, b.aid as aid_right, round(sum(a.x * b.x) / (na.nn * nb.nn), 9) as sim
  from w a join w b using (session) join nrm na on na.aid = a.aid join nrm nb on nb.aid = b.aid
  group by a.aid, b.aid, na.nn, nb.nn),
r as (select *, row_number() over (partition by aid order by sim desc, aid_right) as rank from s)
select aid, aid_right, sim, rank::int as rank from r where rank <= 100
