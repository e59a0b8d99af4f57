-- Per item and type, sessions that acted on the item at two or more distinct times.
with c as (select aid, type, session, count(distinct ts) as c from train_events group by 1, 2, 3)
select aid, count(*) filter (where type = 0 and c >= 2) as repeat_click_sessions,
       count(*) filter (where type = 1 and c >= 2) as repeat_cart_sessions,
       count(*) filter (where type = 2 and c >= 2) as repeat_order_sessions
from c group by aid
