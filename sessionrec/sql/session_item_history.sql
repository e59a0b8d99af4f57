-- Recency-weighted interest per session and item, plain and divided by 1, 6, 3 by type.
with ev as (select distinct session, aid, ts, type from train_events),
p as (
  select *, row_number() over (partition by session order by ts, type, aid) - 1 as i,
         count(*) over (partition by session) as n from ev),
r as (select *, case when n = 1 then 1.0 else pow(2, 0.1 + 0.9 * i / (n - 1)) - 1 end as r from p)
select session, aid, sum(r)::double as hist_recency,
       sum(r / case type when 0 then 1 when 1 then 6 else 3 end)::double as hist_type_weighted, 1 as in_history
from r group by session, aid
