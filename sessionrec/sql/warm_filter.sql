-- Events of warm sessions (5+ distinct items, a cart or order) on warm items (5+ sessions, a cart or order).
with ev as (select distinct session, aid, ts, type from train_events),
ws as (select session from ev group by session having count(distinct aid) >= 5 and max(type) >= 1),
wi as (select aid from ev group by aid having count(distinct session) >= 5 and max(type) >= 1)
select session, aid, ts, type from ev where session in (select session from ws) and aid in (select aid from wi)
