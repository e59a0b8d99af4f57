-- Distinct order times of each session-item pair.
select session, aid, count(distinct ts)::double as weight from train_events where type = 2 group by session, aid
