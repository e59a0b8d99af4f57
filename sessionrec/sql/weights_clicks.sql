-- Weight 1 for every session-item pair with a click.
select distinct session, aid, 1.0::double as weight from train_events where type = 0
