-- Recency-discounted action weights: 2^(0.1 + 0.9 i/(n-1)) - 1 (1 for a one-event session) times 1, 3, 6.
with ev as (select distinct session, aid, ts, type from train_events),
p as (
  select *, row_number() over (partition by session order by ts, type, aid) - 1 as i,
         count(*) over (partition by session) as n
  from ev)
select session, aid,
       sum(case when n = 1 then 1.0 else pow(2, 0.1 + 0.9 * i / (n - 1)) - 1 end
           * case type when 0 then 1 when 1 then 3 else 6 end)::double as weight
from p group by session, aid
