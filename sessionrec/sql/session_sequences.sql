-- Time-ordered item, time and type arrays per session.
with ev as (select distinct session, aid, ts, type from train_events)
select session, list(aid order by ts, type, aid) as aid_seq, list(ts order by ts, type, aid) as ts_seq,
       list(type order by ts, type, aid) as type_seq
from ev group by session
