-- Histogram of session lengths with shares and cumulative shares.
with ev as (select distinct session, aid, ts, type from train_events),
l as (select session, count(*) as length from ev group by session),
h as (select length, count(*) as sessions from l group by length)
select length, sessions, sessions / sum(sessions) over () as share,
       sum(sessions) over (order by length) / sum(sessions) over () as cum_share
from h
