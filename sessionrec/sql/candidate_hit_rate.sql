-- Per source and their union, per type: sessions with a correct candidate, rows and positives.
with r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
pr as (
  select source, try_cast(regexp_extract(session_type, '^(.*)_([^_]*)$', 1) as bigint) as session,
         regexp_extract(session_type, '^(.*)_([^_]*)$', 2) as type, items from n),
c as (
  select distinct source, session, type, unnest(items) as aid from pr
  where session is not null and type in ('clicks', 'carts', 'orders')),
sc as (select source as scope, session, type, aid from c union select distinct 'union', session, type, aid from c),
lab as (
  select sc.*, coalesce(list_contains(l.ground_truth, sc.aid), false)::int as target
  from sc left join test_labels l on l.session = sc.session and l.type = sc.type),
ls as (select type, count(distinct session) as labelled_sessions from test_labels where len(ground_truth) > 0 group by type),
per as (
  select scope, type, count(distinct session) as cand_sessions,
         count(distinct session) filter (where target = 1) as hit_sessions, count(*) as rows, sum(target) as positives
  from lab group by 1, 2)
select scope, type, cand_sessions, hit_sessions, coalesce(labelled_sessions, 0) as labelled_sessions,
       coalesce(hit_sessions::double / nullif(cand_sessions, 0), 0) as hit_rate_cand,
       coalesce(hit_sessions::double / nullif(labelled_sessions, 0), 0) as hit_rate_label,
       rows, positives::bigint as positives
from per left join ls using (type)
