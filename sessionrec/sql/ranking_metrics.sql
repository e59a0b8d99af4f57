-- Hit, precision and recall at 4, 12, 60 and MAP@20 of the mean-score ranking against labels.
with s as (select session, action, aid, round((coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0), 9) as score from ranker_scores),
lab as (select session, type as action, list_distinct(ground_truth) as l from test_labels where len(ground_truth) > 0),
rk as (
  select s.session, s.action, row_number() over (partition by s.session, s.action order by score desc, aid) as i,
         list_contains(lab.l, s.aid)::int as rel, len(lab.l) as nl
  from s join lab using (session, action) where score is not null),
cum as (select *, sum(rel) over (partition by session, action order by i) as hi from rk),
ps as (
  select session, action, any_value(nl) as nl,
         coalesce(sum(rel) filter (where i <= 4), 0) as h4, coalesce(sum(rel) filter (where i <= 12), 0) as h12,
         coalesce(sum(rel) filter (where i <= 60), 0) as h60,
         coalesce(sum(rel * hi / i) filter (where i <= 20), 0) as ap
  from cum group by 1, 2),
m as (
  select action, 'hit' as metric, 4 as k, avg((h4 > 0)::int) as value from ps group by 1
  union all select action, 'hit', 12, avg((h12 > 0)::int) from ps group by 1
  union all select action, 'hit', 60, avg((h60 > 0)::int) from ps group by 1
  union all select action, 'precision', 4, avg(h4 / 4.0) from ps group by 1
  union all select action, 'precision', 12, avg(h12 / 12.0) from ps group by 1
  union all select action, 'precision', 60, avg(h60 / 60.0) from ps group by 1
  union all select action, 'recall', 4, avg(h4 / nl) from ps group by 1
  union all select action, 'recall', 12, avg(h12 / nl) from ps group by 1
  union all select action, 'recall', 60, avg(h60 / nl) from ps group by 1
  union all select action, 'map', 20, avg(ap / least(20, nl)) from ps group by 1)
select action, metric, k::int as k, value::double as value from m
