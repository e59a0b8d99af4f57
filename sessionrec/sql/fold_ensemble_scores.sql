-- Mean of the non-null fold scores of every candidate and how many there were.
select session, action, aid, ((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int)::int as n_folds, (coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0) as score from ranker_scores
