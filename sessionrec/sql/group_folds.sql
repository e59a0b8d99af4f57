-- Fold of every labelled session: seeded hash mod 5.
select distinct session, (('0x' || substr(md5('42:' || session), 1, 15))::bigint % 5)::int as fold from test_labels
