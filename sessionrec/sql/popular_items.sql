-- The 20 items with most events per scope (clicks, carts, orders, all), ties by smaller aid.
with ev as (select distinct session, aid, ts, type from train_events),
scoped as (
  select case type when 0 then 'clicks' when 1 then 'carts' else 'orders' end as scope, aid from ev
  union all select 'all', aid from ev),
c as (select scope, aid, count(*) as n_events from scoped group by scope, aid),
r as (select *, row_number() over (partition by scope order by n_events desc, aid) as rank from c)
select scope, rank::int as rank, aid, n_events from r where rank <= 20
