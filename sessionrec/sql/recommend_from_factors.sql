-- The 20 items with the largest dot product with each session's vector, ties smaller aid.
with s as (select session, vector::double[] as v from session_factors where vector is not null),
i as (select aid, vector::double[] as u from item_vectors where vector is not null),
d as (select session, aid, list_dot_product(v, u) as score from s, i),
r as (select *, row_number() over (partition by session order by score desc, aid) as rank from d)
select session, aid, score, rank::int as rank from r where rank <= 20
