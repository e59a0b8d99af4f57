-- Position from the start and the end, session length and offset from the last five.
with ev as (select distinct session, aid, ts, type from train_events)
select session, aid, ts, type,
       (row_number() over (partition by session order by ts, type, aid) - 1)::int as pos,
       (row_number() over (partition by session order by ts desc, type desc, aid desc) - 1)::int as pos_rev,
       (count(*) over (partition by session))::int as length,
       (count(*) over (partition by session) - 5)::int as "offset"
from ev
