WITH sums AS (
    SELECT count(*) AS n,
           if(count(bad_match) = count(*), count(*) FILTER (bad_match), NULL) AS bad_match_sum,
           count(*) FILTER (old_label_match) AS old_label_match_sum,
           count(*) FILTER (new_label_match) AS new_label_match_sum
    FROM {{apply_decisions}}
)
SELECT n,
       bad_match_sum,
       round_even(10000 * bad_match_sum / nullif(n, 0), 0) / 100 AS bad_match_pct,
       old_label_match_sum,
       round_even(10000 * old_label_match_sum / nullif(n, 0), 0) / 100 AS old_label_match_pct,
       new_label_match_sum,
       round_even(10000 * new_label_match_sum / nullif(n, 0), 0) / 100 AS new_label_match_pct
FROM sums
