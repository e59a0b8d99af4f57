-- Time-of-day statistics and weekday and hour shares per item (UTC).
with ev as (select distinct session, aid, ts, type from train_events),
t as (
  select aid, (100 * hour(epoch_ms(ts)) + floor(100 * minute(epoch_ms(ts)) / 60))::double as hm,
         isodow(epoch_ms(ts)) - 1 as wd, hour(epoch_ms(ts)) as hr from ev)
select aid, avg(hm) as hm_mean, median(hm)::double as hm_median, coalesce(stddev_samp(hm), 0) as hm_std,
  avg((wd = 0)::int) as wd_0, avg((wd = 1)::int) as wd_1, avg((wd = 2)::int) as wd_2, avg((wd = 3)::int) as wd_3,
  avg((wd = 4)::int) as wd_4, avg((wd = 5)::int) as wd_5, avg((wd = 6)::int) as wd_6,
  avg((hr = 0)::int) as hr_0, avg((hr = 1)::int) as hr_1, avg((hr = 2)::int) as hr_2, avg((hr = 3)::int) as hr_3,
  avg((hr = 4)::int) as hr_4, avg((hr = 5)::int) as hr_5, avg((hr = 6)::int) as hr_6, avg((hr = 7)::int) as hr_7,
  avg((hr = 8)::int) as hr_8, avg((hr = 9)::int) as hr_9, avg((hr = 10)::int) as hr_10, avg((hr = 11)::int) as hr_11,
  avg((hr = 12)::int) as hr_12, avg((hr = 13)::int) as hr_13, avg((hr = 14)::int) as hr_14, avg((hr = 15)::int) as hr_15,
  avg((hr = 16)::int) as hr_16, avg((hr = 17)::int) as hr_17, avg((hr = 18)::int) as hr_18, avg((hr = 19)::int) as hr_19,
  avg((hr = 20)::int) as hr_20, avg((hr = 21)::int) as hr_21, avg((hr = 22)::int) as hr_22, avg((hr = 23)::int) as hr_23
from t group by aid
