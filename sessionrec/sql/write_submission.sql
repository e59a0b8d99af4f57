-- First 20 items per session and action by mean fold score, as submission rows.
with s as (select session, action, aid, (coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0) as score from ranker_scores),
rk as (select *, row_number() over (partition by session, action order by score desc, aid) as rank
       from s where score is not null)
select session || '_' || action as session_type, array_to_string(list(aid::varchar order by rank), ' ') as labels
from rk where rank <= 20 group by session, action
