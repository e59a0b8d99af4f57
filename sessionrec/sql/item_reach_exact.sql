-- Distinct sessions per item, for each action type and for all.
with e as (
  select aid, session, case type when 0 then 'clicks' when 1 then 'carts' when 2 then 'orders' end as scope from train_events
  union all
  select aid, session, 'all' from train_events)
select aid, scope, count(distinct session) as sessions from e where scope is not null group by aid, scope
