-- Train rows before the start; whole sessions starting in [start, end) on items seen in train.
with ev as (select distinct session, aid, ts, type from train_events),
tr as (select * from ev where ts < 1740355200000),
vs as (select session from ev group by session having min(ts) >= 1740355200000 and min(ts) < 1740960000000)
select session, aid, ts, type, 'train' as split from tr
union all
select session, aid, ts, type, 'valid' as split from ev
where session in (select session from vs) and aid in (select aid from tr)
