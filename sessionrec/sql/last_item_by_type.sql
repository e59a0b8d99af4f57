-- Last clicked, carted and ordered item of each session.
with ev as (select distinct session, aid, ts, type from train_events)
select session, arg_max(aid, (ts, type, aid)) filter (where type = 0) as last_click,
       arg_max(aid, (ts, type, aid)) filter (where type = 1) as last_cart,
       arg_max(aid, (ts, type, aid)) filter (where type = 2) as last_order
from ev group by session
