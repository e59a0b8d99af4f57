-- Mean over sessions with positives of top-20 hits / min(20, positive candidates).
with s as (select session, action, aid, round((coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0), 9) as score from ranker_scores),
sc as (
  select s.*, coalesce(list_contains(l.ground_truth, s.aid), false)::int as target,
         row_number() over (partition by s.session, s.action order by s.score desc, s.aid) as rk
  from s left join test_labels l on l.session = s.session and l.type = s.action
  where s.score is not null),
ps as (
  select session, action, sum(target) filter (where rk <= 20) as h, sum(target) as p from sc group by 1, 2)
select action, avg(h / least(20, p))::double as recall, count(*) as sessions from ps where p > 0 group by action
