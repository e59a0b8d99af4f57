-- AUC (ties count one half) and log loss of mean fold scores as probabilities.
with s as (select session, action, aid, (coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0) as p from ranker_scores),
sc as (
  select s.action, s.p, coalesce(list_contains(l.ground_truth, s.aid), false)::int as target
  from s left join test_labels l on l.session = s.session and l.type = s.action where s.p is not null),
rk as (select *, rank() over (partition by action order by p) + (count(*) over (partition by action, p) - 1) / 2.0 as r from sc),
a as (
  select action, count(*) as rows, sum(target) as positives, sum(r) filter (where target = 1) as rs,
         avg(-(target * ln(greatest(least(p, 1 - 1e-15), 1e-15)) + (1 - target) * ln(1 - greatest(least(p, 1 - 1e-15), 1e-15)))) as logloss
  from rk group by action)
select action, rows, positives::bigint as positives,
       case when positives > 0 and positives < rows
            then (rs - positives * (positives + 1) / 2.0) / (positives * (rows - positives)) end::double as auc,
       logloss::double as logloss
from a
