-- uses: constructor_clean_table
WITH teams AS (
    SELECT constructor_id, count(*) AS row_count, sum(target)::BIGINT AS win_count,
        (sum(count(*)) OVER ())::DOUBLE AS all_rows, (sum(sum(target)) OVER ())::DOUBLE AS all_wins
    FROM constructor_clean_table WHERE target IN (0, 1) GROUP BY constructor_id
), gains AS (
    SELECT *, win_count - row_count * (all_wins / all_rows) AS excess_wins,
        coalesce(excess_wins * excess_wins * all_rows / nullif(row_count * (all_rows - row_count), 0), 0) AS gain
    FROM teams
)
SELECT (row_number() OVER (ORDER BY gain DESC, constructor_id))::INT AS gain_rank,
    constructor_id, row_count, win_count, excess_wins, gain
FROM gains QUALIFY gain_rank <= 1000
