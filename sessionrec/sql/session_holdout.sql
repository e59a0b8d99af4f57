-- The 1000 sessions with the smallest seeded hash are held out.
with ev as (select distinct session, aid, ts, type from train_events),
s as (select distinct session from ev),
h as (
  select session from s
  order by ('0x' || substr(md5('42:' || session), 1, 15))::bigint, session limit 1000)
select session, aid, ts, type, session in (select session from h) as held_out from ev
