-- Best 20 candidates per session and action by mean fold score rounded to 9 places, ties smaller aid.
with s as (select session, action, aid, round((coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0), 9) as score from ranker_scores),
r as (select *, row_number() over (partition by session, action order by score desc, aid) as rank
      from s where score is not null)
select session, action, rank::int as rank, aid, score from r where rank <= 20
