select *, total_opportunities >= 90 and named_offices >= 3 and thin_offices = 0 as volume_ok,
       least(won_opportunities, lost_opportunities) > 0 as outcomes_ok, unknown_office_ratio <= 0.05 as unknown_ok,
       round(mean_win_rate, 9) between 0.05 and 0.85 and round(mean_leakage_ratio, 9) between 0.05 and 0.8 as rates_ok
from (
    select metric_month, sum(total_opportunities)::bigint as total_opportunities,
           sum(won_opportunities)::bigint as won_opportunities, sum(lost_opportunities)::bigint as lost_opportunities,
           count(*) filter (regional_office != 'Unknown') as named_offices,
           count(*) filter (o.total_opportunities < 30) as thin_offices,
           sum(if(regional_office = 'Unknown', o.total_opportunities, 0)) / sum(o.total_opportunities) as unknown_office_ratio,
           avg(win_rate) as mean_win_rate, avg(leakage_ratio) as mean_leakage_ratio
    from executive_overview o
    group by 1
)
