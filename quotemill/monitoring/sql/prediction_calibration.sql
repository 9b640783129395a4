SELECT least(floor(10 * prob_up), 9)::INT AS bin,
       count(*) AS n,
       avg(prob_up) AS mean_prob,
       avg(actual) AS up_share,
       sum(sum(actual)) OVER (ORDER BY bin DESC) / sum(n) OVER (ORDER BY bin DESC) AS precision_from_here
FROM judged
WHERE actual IS NOT NULL AND prob_up BETWEEN 0 AND 1
GROUP BY bin
