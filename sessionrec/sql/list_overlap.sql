-- Share of rules_v1's first 20 distinct items per key that knn_tfidf also lists.
with r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
pr as (
  select source, try_cast(regexp_extract(session_type, '^(.*)_([^_]*)$', 1) as bigint) as session,
         regexp_extract(session_type, '^(.*)_([^_]*)$', 2) as type, items from n),
pred as (
  select source, session, type, list_distinct(flatten(list(items[1:20]))) as p from pr
  where session is not null and type in ('clicks', 'carts', 'orders') group by 1, 2, 3),
a as (select session, type, p from pred where source = 'rules_v1' and len(p) > 0),
b as (select session, type, p from pred where source = 'knn_tfidf')
select a.session, a.type, len(a.p)::int as n_a, len(list_intersect(a.p, coalesce(b.p, [])))::int as n_common,
       len(list_intersect(a.p, coalesce(b.p, []))) / len(a.p) as share
from a left join b using (session, type)
