-- Reranked top 20 where a session and type has one, else the base list, per base key.
with r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
b as (select session_type, max(items[1:20]) as items from n where source = 'rules_v1' group by 1),
s as (select session, action, aid, round((coalesce(scores_fold0, 0) + coalesce(scores_fold1, 0) + coalesce(scores_fold2, 0) + coalesce(scores_fold3, 0) + coalesce(scores_fold4, 0)) / nullif((scores_fold0 is not null)::int + (scores_fold1 is not null)::int + (scores_fold2 is not null)::int + (scores_fold3 is not null)::int + (scores_fold4 is not null)::int, 0), 9) as score from ranker_scores),
rk as (select *, row_number() over (partition by session, action order by score desc, aid) as rank
       from s where score is not null),
o as (select session || '_' || action as session_type, list(aid order by rank) as items from rk where rank <= 20 group by 1)
select b.session_type, array_to_string(list_transform(coalesce(o.items, b.items), lambda x: x::varchar), ' ') as labels
from b left join o using (session_type)
