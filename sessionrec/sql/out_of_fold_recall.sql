-- Recall of the top 20 by mean fold score against the full labels, per action and weighted.
with s as (select session, action, aid, round((coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0), 9) as score from ranker_scores),
rk as (select *, row_number() over (partition by session, action order by score desc, aid) as r from s where score is not null),
top as (select session, action, list(aid) filter (where r <= 20) as p from rk group by 1, 2),
lab as (select session, type as action, list_distinct(ground_truth) as l from test_labels where len(ground_truth) > 0),
hits as (
  select action, len(list_intersect(p, l)) as h, least(20, len(l)) as g from top join lab using (session, action)),
t as (select * from (values ('clicks'), ('carts'), ('orders')) v(action)),
per as (select t.action, coalesce(sum(h)::double / nullif(sum(g), 0), 0) as recall from t left join hits using (action) group by 1)
select action, recall from per
union all
select 'total', sum(recall * case action when 'clicks' then 0.1 when 'carts' then 0.3 else 0.6 end) from per
