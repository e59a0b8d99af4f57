-- Item to next item within a session and UTC day; top 50 successors per item.
with ev as (select distinct session, aid, ts, type from train_events),
t as (
  select aid, lead(aid) over (partition by session, ts // 86400000 order by ts, type, aid) as aid_next from ev),
c as (select aid, aid_next, count(*) as n from t where aid_next is not null group by 1, 2),
r as (select *, row_number() over (partition by aid order by n desc, aid_next) as rank from c)
select aid, aid_next, n, rank::int as rank from r where rank <= 50
