-- Target 1 where the candidate is in that session's ground truth for the type.
with rs as (
  with r as (select distinct source, session_type, labels from submission_rows),
  p as (select source, lower(trim(session_type)) as st, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
  k as (
    select distinct source, try_cast(regexp_extract(st, '^(.*)_([^_]*)$', 1) as bigint) as session,
           regexp_extract(st, '^(.*)_([^_]*)$', 2) as type, items
    from p)
  select source, session, type, unnest(generate_series(1, len(items)))::int as pos, unnest(items) as aid
  from k where session is not null and type in ('clicks', 'carts', 'orders') and len(items) > 0),
c as (select distinct session, type, aid from rs where aid <> -1)
select c.session, c.type, c.aid, coalesce(list_contains(l.ground_truth, c.aid), false)::int as target
from c left join test_labels l on l.session = c.session and l.type = c.type
