-- Sessions started since 1740355200000 with a cart or order and at least five events.
with ev as (select distinct session, aid, ts, type from train_events)
select session, min(ts) as start_ts, count(*) as n_events, count(*) filter (where type in (1, 2)) as n_buys
from ev group by session
having min(ts) >= 1740355200000 and count(*) filter (where type in (1, 2)) >= 1 and count(*) >= 5
