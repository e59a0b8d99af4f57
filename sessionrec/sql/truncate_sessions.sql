-- Seeded cut of every session: positions below 1 + h('42:' || session) mod n are input.
with ev as (select distinct session, aid, ts, type from train_events),
p as (
  select *, row_number() over (partition by session order by ts, type, aid) as pos,
         count(*) over (partition by session) as n
  from ev)
select session, aid, ts, type, pos::int as pos,
       (1 + ('0x' || substr(md5('42:' || session), 1, 15))::bigint % n)::int as cut,
       pos < 1 + ('0x' || substr(md5('42:' || session), 1, 15))::bigint % n as is_input
from p
