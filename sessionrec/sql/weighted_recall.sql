-- Weighted recall at 20 of every stored source, per type and in total.
with te as (
  select distinct session, e.aid as aid, e.ts as ts,
         case lower(trim(e.type)) when 'clicks' then 0 when 'carts' then 1 when 'orders' then 2 end as type
  from (select session, unnest(events) as e from test_sessions)
  where e.aid is not null and e.ts is not null and lower(trim(e.type)) in ('clicks', 'carts', 'orders')),
inp as (select session from test_sessions where len(events) > 0 group by session),
r as (select distinct source, session_type, labels from submission_rows),
n as (select source, lower(trim(session_type)) as session_type, list_transform(list_filter(string_split_regex(trim(coalesce(labels, '')), '\s+'), lambda x: x <> '' and try_cast(x as bigint) is not null), lambda x: x::bigint) as items from r),
pr as (
  select source, try_cast(regexp_extract(session_type, '^(.*)_([^_]*)$', 1) as bigint) as session,
         regexp_extract(session_type, '^(.*)_([^_]*)$', 2) as type, items from n),
pred as (
  select source, session, type, list_distinct(flatten(list(items[1:20]))) as p from pr
  where session is not null and type in ('clicks', 'carts', 'orders') group by 1, 2, 3),
lab as (select session, type, list_distinct(ground_truth) as l from test_labels where session in (select session from inp)),
src as (select distinct source from submission_rows),
hits as (
  select src.source, lab.session, lab.type, len(list_intersect(coalesce(p, []), l)) as hits,
         least(20, len(l)) as gt
  from src cross join lab
  left join pred on pred.source = src.source and pred.session = lab.session and pred.type = lab.type),
t as (select * from (values ('clicks'), ('carts'), ('orders')) v(type)),
per as (
  select src.source, t.type, coalesce(sum(hits)::double / nullif(sum(gt), 0), 0) as recall
  from src cross join t left join hits on hits.source = src.source and hits.type = t.type group by 1, 2)
select source, type, recall from per
union all
select source, 'total', sum(recall * case type when 'clicks' then 0.1 when 'carts' then 0.3 else 0.6 end) from per group by source
