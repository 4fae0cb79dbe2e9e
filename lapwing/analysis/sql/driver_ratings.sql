WITH RECURSIVE pairs AS MATERIALIZED {teammate_head_to_head}, sides(own, other, won, lost) AS (
    SELECT * FROM (
        SELECT driver_a, driver_b, wins_a, wins_b FROM pairs
        UNION ALL SELECT driver_b, driver_a, wins_b, wins_a FROM pairs
    )
), steps(step, driver_number, wins, losses, rating) AS (
    SELECT 0, own, sum(won)::BIGINT, sum(lost)::BIGINT, 1::DOUBLE FROM sides GROUP BY own
    UNION ALL
    SELECT i.step + 1, own, i.wins, i.losses,
           (i.wins + 1) / (2 / (i.rating + 1) + sum((won + lost) / (i.rating + j.rating)))
    FROM sides JOIN steps i ON i.driver_number = own JOIN steps j ON j.driver_number = other
    WHERE i.step < 20
    GROUP BY i.step, own, i.wins, i.losses, i.rating
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 20
